with failures as (
    select completed_at at time zone 'UTC' as failed_at, started_at at time zone 'UTC' as counted_at,
        true as is_run, source_file
    from load_runs
    where status = 'FAILED'
    union all
    select last_load_time, last_load_time, false, file_name
    from {history_copies}
    where outcome in ('LOAD_FAILED', 'PARTIALLY_LOADED')
),
recent_runs as (
    select status from load_runs where started_at >= timestamptz '2025-07-02 00:00:00+00'
),
figures as (
    select
        greatest(
            (select max(loaded_at) at time zone 'UTC' from raw_deliveries),
            (select max(last_load_time) from {history_copies} where outcome = 'LOADED')
        ) as last_successful_load_at,
        (select max(failed_at) from failures) as last_failed_load_at,
        (
            select last(source_file order by failed_at, is_run, source_file) from failures where failed_at is not null
        ) as last_failed_file,
        (select count(*) from failures where counted_at >= '2025-07-25') as failed_load_count_7d,
        (select count(*) from {watched_queries} where failed and start_time >= '2025-07-31') as failed_query_count_24h,
        (select max(start_time) from {watched_queries} where failed and start_time >= '2025-07-25')
            as last_failed_query_at,
        (select count(*) from raw_deliveries) as raw_row_count,
        (select count(*) from recent_runs) as audited_run_count_30d,
        (select count(*) from recent_runs where status = 'SUCCEEDED') as successful_run_count_30d,
        (select count(*) from recent_runs where status = 'FAILED') as failed_run_count_30d,
        credits_24h as total_credits_24h,
        credits_30d as total_credits_30d,
        approximate_cost_30d
    from {warehouse_spend}
    where warehouse_name = 'ALL'
)
select
    timestamp '2025-08-01' as observed_at,
    case
        when last_successful_load_at is null then 'NO_DATA'
        when failed_load_count_7d + failed_query_count_24h > 0 then 'ATTENTION'
        else if(last_successful_load_at < '2025-07-25', 'STALE', 'HEALTHY')
    end as operational_status,
    *
from figures
