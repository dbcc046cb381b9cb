with summed as (
    select
        trust_id, school_id, survey_period, question_code,
        cohort.answered_response_count as fact_answered_count,
        coalesce(sum(response_count), 0)::bigint as distribution_count,
        coalesce(sum(response_rate::decimal(9, 4)), 0) as total
    from {protected_cohorts} as cohort
    left join {response_distribution} using (trust_id, school_id, survey_period, question_code)
    where not cohort.is_suppressed and cohort.answered_response_count > 0
    group by all
)
select
    * exclude (total),
    (10000 * total)::bigint / 10000 as total_response_rate,
    fact_answered_count <> distribution_count as count_mismatch,
    total not between 0.999 and 1.001 as rate_mismatch
from summed
where count_mismatch or rate_mismatch
