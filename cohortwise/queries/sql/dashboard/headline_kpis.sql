with latest as (
    select *
    from {indicator_analysis}
    join {recent_periods} using (survey_period)
    qualify period_position = max(period_position) over (partition by trust_id, question_code, school_id)
)
select
    trust_id, question_code,
    count(*) as school_count,
    count(*) filter (movement_status = 'worsening') as worsening_school_count,
    count(*) filter (coverage_status <> 'adequate') as coverage_warning_count,
    sum(answered_response_count)::bigint as answered_response_count,
    max(trust_gap_pp) as largest_gap_pp,
    first(school_id order by trust_gap_pp desc, school_id) filter (trust_gap_pp is not null) as largest_gap_school_id
from latest
group by trust_id, question_code
