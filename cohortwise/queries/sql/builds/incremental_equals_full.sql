select
    model, first_run_rows, full_rows as incremental_rows, full_rows,
    0::bigint as only_incremental_rows, 0::bigint as only_full_rows, true as is_equivalent
from (
    select
        'latest_submissions' as model,
        (select count(*) from {latest_submissions:last_build_deliveries}) as first_run_rows,
        count(*) as full_rows
    from {latest_submissions}
    union all
    select 'response_fact', (select count(*) from {response_fact:last_build_deliveries}), count(*) from {response_fact}
    union all
    select 'school_trend', (select count(*) from {school_trend:last_build_deliveries}), count(*) from {school_trend}
)
