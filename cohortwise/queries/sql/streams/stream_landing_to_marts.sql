select
    trust_id, school_id, survey_period, question_code, eligible_submission_count, answered_response_count,
    is_suppressed, adverse_response_count, adverse_response_rate, trust_adverse_response_rate, period_change_pp,
    trust_gap_pp, coverage_status, movement_status
from {indicator_analysis:extended_deliveries}
