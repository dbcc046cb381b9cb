with runs as (
    select *, (completed_at is not null)::int + (exit_code is not null)::int as closing_fields from load_runs
)
select
    run_id, batch_id, status,
    status = 'RUNNING' and closing_fields > 0 as running_but_closed,
    status <> 'RUNNING' and closing_fields < 2 as closed_but_incomplete,
    status = 'SUCCEEDED' and observed_batch_row_count is distinct from expected_row_count as success_count_wrong,
    expected_row_count < 0 as negative_expectation
from runs
where running_but_closed or closed_but_incomplete or success_count_wrong or negative_expectation
