with delivered as (
    select source_file, count(*) as deliveries, count(distinct loaded_at) as loads from raw_deliveries group by all
),
audited as (
    select source_file, count(*) as runs, last(status order by started_at, run_id) as last_run_status
    from load_runs
    group by all
),
logged as (
    select
        file_name as source_file,
        count(*) as copies,
        last(outcome order by last_load_time nulls first, outcome) as last_copy_status
    from (select distinct * from {history_copies})
    group by all
)
select
    source_file,
    coalesce(deliveries, 0) as raw_row_count,
    coalesce(loads, 0) as raw_load_count,
    coalesce(runs, 0) as run_count,
    last_run_status,
    coalesce(copies, 0) as copy_count,
    last_copy_status,
    case
        when deliveries is null then 'not_loaded'
        when loads > 1 then 'loaded_twice'
        when copies is null then 'unlogged'
        when last_run_status <> 'SUCCEEDED' or last_copy_status in ('LOAD_FAILED', 'PARTIALLY_LOADED') then 'disputed'
        else 'ok'
    end as finding
from delivered
full join audited using (source_file)
full join logged using (source_file)
