select
    school_id, survey_period,
    (row_number() over (order by period_position, school_id))::int as sort_position,
    category_label, eligible_submission_count, indicator_count, answered_question_response_count, is_suppressed,
    adverse_question_response_rate, missing_question_response_rate, previous_adverse_question_response_rate,
    period_change_pp, trust_adverse_question_response_rate, trust_gap_pp
from {category_analysis}
join {recent_periods} using (survey_period)
where trust_id = 'trust_north' and category_code = 'mood'
