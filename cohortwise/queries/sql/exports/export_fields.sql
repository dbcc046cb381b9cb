-- Every record's fields without their quotes, as they stand and trimmed.
select
    export_file,
    record_number,
    [
        if(cell like '"%"', replace(cell[2:-2], '""', '"'), cell)
        for cell in regexp_extract_all(
            if(record_number = 1, regexp_replace(csv_record, '^\x{FEFF}', ''), csv_record) || ',',
            '("(?:[^"]|"")*"|[^,]*),',
            1
        )
    ] as fields,
    [regexp_replace(cell, '^[\s\v\pZ\x{FEFF}]+|[\s\v\pZ\x{FEFF}]+$', '', 'g') for cell in fields] as trimmed
from survey_exports
