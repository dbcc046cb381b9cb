select
    school_id, survey_period,
    (row_number() over (order by period_position, school_id))::int as sort_position,
    school_classification, eligible_submission_count, answered_response_count, is_suppressed,
    adverse_response_rate, missing_response_rate, previous_adverse_response_rate, period_change_pp,
    trust_adverse_response_rate, trust_gap_pp, coverage_status, movement_status
from {indicator_analysis}
join {recent_periods} using (survey_period)
where trust_id = 'trust_north' and question_code = 'feels_low'
    and sort_text <= '0000002025 2 2025_spring'
