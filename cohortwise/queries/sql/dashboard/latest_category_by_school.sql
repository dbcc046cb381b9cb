with latest as (
    select *
    from {category_analysis}
    join {recent_periods} using (survey_period)
    qualify period_position = max(period_position) over (partition by trust_id, category_code, school_id)
)
select
    trust_id, category_code, school_id, survey_period,
    (row_number() over (
        partition by trust_id, category_code order by period_change_pp desc nulls last, school_id
    ))::int as sort_position,
    eligible_submission_count, indicator_count, is_suppressed, adverse_question_response_rate, period_change_pp,
    trust_gap_pp
from latest
