with checksums as (
    select export_file, sha256(string_agg(csv_record || e'\r\n', '' order by record_number)) as sha256
    from survey_exports
    group by export_file
),
counted as (
    select
        export_file, file_sha256, expected_responses,
        count(record_number) as records,
        count(*) filter (record_number >= 3) as response_count,
        count(*) filter (len(fields) <> 569) as wrong_width_records,
        count(distinct nullif(trimmed[2], '')) filter (record_number >= 3) as distinct_ids,
        count(*) filter (record_number >= 3 and coalesce(trimmed[4], '') <> local_authority) as strangers
    from {export_fields}
    full join export_register using (export_file)
    group by all
)
select
    export_file,
    case
        when file_sha256 is null then 'unregistered'
        when records = 0 then 'missing'
        when sha256 <> file_sha256 then 'checksum'
        when records <> expected_responses + 2 then 'row_count'
        when wrong_width_records > 0 then 'width'
        when distinct_ids <> response_count then 'ids'
        when strangers > 0 then 'authority'
        else 'ok'
    end as status,
    response_count, wrong_width_records, distinct_ids,
    if(file_sha256 is null, null, strangers) as foreign_responses
from counted
left join checksums using (export_file)
