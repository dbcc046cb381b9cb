with counted as (
    select
        data_file,
        count(*) filter (line_text <> '') as line_count,
        count(*) filter (line_text <> '' and sent is null) as bad_line_count,
        min(line_number) filter (line_text <> '' and sent is null) as first_bad_line
    from {judged_lines}
    group by data_file
)
select
    data_file,
    case
        when not ends_with(data_file, '.ndjson.gz') then 'ignored'
        when data_file in (select source_file from raw_deliveries) then 'already_loaded'
        when bad_line_count > 0 then 'rejected'
        else 'new'
    end as status,
    line_count, bad_line_count, first_bad_line
from counted
