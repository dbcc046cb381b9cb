select
    trust_id, school_id,
    (row_number() over (partition by trust_id order by period_change_pp desc nulls last, school_id))::int
        as sort_position,
    indicator_label, answered_response_count, adverse_response_rate, previous_adverse_response_rate,
    period_change_pp, movement_status, coverage_status
from {indicator_analysis}
where question_code = 'has_fun' and survey_period = '2025_summer'
