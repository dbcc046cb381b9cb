select
    * replace (
        pipe_received_time at time zone 'UTC' as pipe_received_time,
        last_load_time at time zone 'UTC' as last_load_time
    ),
    replace(upper(status), ' ', '_') as outcome
from copy_history
where table_name = 'raw_deliveries'
