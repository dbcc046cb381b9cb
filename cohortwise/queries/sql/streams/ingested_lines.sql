-- What automatic ingest appends, apart from the time of loading.
select
    data_file as source_file,
    line_number as source_file_row_number,
    'auto:' || data_file as load_run_id,
    sent ->> 'event_id' as event_id,
    sent ->> 'batch_id' as batch_id
from {judged_lines}
join {landing_file_triage} using (data_file)
where status = 'new' and line_text <> ''
