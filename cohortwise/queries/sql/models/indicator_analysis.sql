with compared as (
    select
        cohort.*,
        indicator_label, category_code, category_label, direction, interpretation_note,
        benchmark.* exclude (trust_id, survey_period, question_code, school_count),
        lag(adverse_response_count) over series as previous_adverse_response_count,
        lag(answered_response_count) over series as previous_answered_response_count,
        lag(adverse_response_rate) over series as previous_adverse_response_rate
    from {protected_cohorts} as cohort
    join {trust_benchmark} as benchmark using (trust_id, survey_period, question_code)
    join {survey_periods} using (survey_period)
    join indicator_catalog using (question_code)
    window series as (partition by trust_id, school_id, question_code order by sort_position)
)
select
    *,
    (10000 * (adverse_response_rate - previous_adverse_response_rate))::int / 100 as period_change_pp,
    (10000 * (adverse_response_rate - trust_adverse_response_rate))::int / 100 as trust_gap_pp,
    case
        when previous_adverse_response_rate is null then 'no_comparison'
        when abs(period_change_pp) >= 1 then if(period_change_pp > 0, 'worsening', 'improving')
        else 'stable'
    end as movement_status
from compared
