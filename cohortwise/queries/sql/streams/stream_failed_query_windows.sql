select
    warehouse_name,
    date_trunc('hour', start_time) - to_hours(hours_back) as window_start,
    date_trunc('hour', start_time) - to_hours(hours_back - 24) as window_end,
    count(*) as query_count,
    count(*) filter (failed) as failed_query_count,
    max(start_time) filter (failed) as last_failed_query_at
from (select *, unnest(range(24)) as hours_back from {watched_queries})
group by all
