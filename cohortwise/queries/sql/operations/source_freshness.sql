with loads as (
    select 'source' as scope, null as school_id, max(loaded_at) as last_loaded_at from {judged_deliveries}
    union all
    select 'school', school_id, max(loaded_at) from {valid_deliveries} where school_id is not null group by school_id
)
select
    *,
    floor(date_diff('microsecond', last_loaded_at, timestamp '2025-08-01') / 1000000)::bigint as age_seconds,
    if(age_seconds <= 7 * 86400, 'pass', if(age_seconds <= 30 * 86400, 'warn', 'error')) as status
from loads
