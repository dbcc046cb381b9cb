with summed as (
    select
        trust_id, school_id, survey_period, category_code, category_change_pp,
        count(*) as driver_count,
        count(*) - count(category_change_contribution_pp) as null_driver_count,
        sum(category_change_contribution_pp::decimal(9, 2)) as total
    from {change_drivers}
    where category_change_pp is not null and not is_suppressed
    group by all
)
select
    trust_id, school_id, survey_period, category_code, driver_count, null_driver_count,
    (100 * total)::bigint / 100 as driver_change_pp,
    category_change_pp,
    coalesce(abs(total - category_change_pp::decimal(9, 2)) > 0.06, false) as is_violation
from summed
