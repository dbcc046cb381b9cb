-- The lines of the batch files without a bad line, shaped like raw deliveries, with their file's status.
select
    line_text as envelope, data_file as source_file, line_number as source_file_row_number,
    landed_at as loaded_at, status
from batch_lines
join {landing_file_triage} using (data_file)
where line_text <> '' and status <> 'ignored' and bad_line_count = 0
