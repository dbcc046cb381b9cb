with queries as (
    select
        warehouse_name,
        date_trunc('hour', start_time at time zone 'UTC') as hour,
        coalesce(nullif(query_tag, ''), '(untagged)') as tag,
        execution_status,
        count(*) over (partition by warehouse_name, hour) as sharers
    from query_history
),
metered as (
    select warehouse_name, date_trunc('hour', start_time at time zone 'UTC') as hour, sum(credits_used) as used
    from warehouse_metering
    group by all
)
select
    hour::date as usage_date,
    warehouse_name,
    coalesce(tag, '(idle)') as query_tag,
    count(tag) as query_count,
    count(*) filter (execution_status <> 'SUCCESS') as failed_query_count,
    coalesce(fsum(used::double / coalesce(sharers, 1)), 0) as credits
from queries
full join metered using (warehouse_name, hour)
where warehouse_name in ('LOAD_WH', 'TRANSFORM_WH', 'APP_WH')
group by all
