select
    file_name, status, row_count, error_count, first_error_message, pipe_received_time, last_load_time,
    coalesce(error_count, 0) > 0 and outcome in ('LOAD_FAILED', 'PARTIALLY_LOADED', 'LOAD_SKIPPED') as is_rejected,
    rank() over (order by last_load_time desc) as recency_rank
from {history_copies}
where pipe_received_time is not null and contains(file_name, 'batch_') and last_load_time >= '2025-07-18'
