select
    batch_id, expected_row_count, source_file,
    count(source_file) as actual_row_count,
    if(source_file is null, 'missing_batch', 'count_mismatch') as finding
from (select distinct batch_id, expected_row_count from load_runs)
left join (select sent ->> 'batch_id' as batch_id, source_file from {judged_deliveries}) using (batch_id)
group by batch_id, expected_row_count, source_file
having source_file is null or actual_row_count <> expected_row_count
