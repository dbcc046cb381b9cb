with lines as (
    select warehouse_name as member, unnest([warehouse_name, 'ALL']) as line
    from (select unnest(['LOAD_WH', 'TRANSFORM_WH', 'APP_WH']) as warehouse_name)
)
select
    line as warehouse_name,
    round(coalesce(sum(credits_used) filter (start_time >= timestamptz '2025-07-31 00:00:00+00'), 0), 4)::double
        as credits_24h,
    round(coalesce(sum(credits_used), 0), 4)::double as credits_30d,
    round(coalesce(sum(credits_used), 0) * 2.5, 2)::double as approximate_cost_30d
from lines
left join warehouse_metering on warehouse_name = member and start_time >= timestamptz '2025-07-02 00:00:00+00'
group by line
