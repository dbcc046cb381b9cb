select warehouse_name, start_time at time zone 'UTC' as start_time, execution_status <> 'SUCCESS' as failed
from query_history
where warehouse_name in ('LOAD_WH', 'TRANSFORM_WH', 'APP_WH') and query_tag is distinct from 'expected_failure'
