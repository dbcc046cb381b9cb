with attempts as (
    select
        manifest_file, batch_id, data_file, row_count,
        case
            when data_file in (select source_file from raw_deliveries) then 'skipped'
            when bad_line_count > 0 then 'aborted'
            else 'loaded'
        end as load_outcome
    from batch_manifests
    join {landing_file_triage} using (data_file)
    where regexp_full_match(batch_id, '[A-Za-z0-9_-]+') and regexp_full_match(data_file, '[A-Za-z0-9_.-]+')
        and row_count >= 0
),
history as (
    select source_file, sent ->> 'batch_id' as batch_id from {judged_deliveries}
    union all
    select data_file, sent ->> 'batch_id'
    from {judged_lines}
    where line_text <> '' and data_file in (select data_file from attempts where load_outcome = 'loaded')
),
counted as (
    select
        manifest_file,
        load_outcome,
        load_outcome <> 'aborted'
            and row_count = (select count(*) from history where history.batch_id = attempts.batch_id) as succeeded,
        (select count(*) from history where source_file = data_file) as file_row_count
    from attempts
)
select
    manifest_file,
    case succeeded when true then 'SUCCEEDED' when false then 'FAILED' else 'REFUSED' end as status,
    load_outcome,
    if(succeeded, row_count, null) as observed_batch_row_count,
    file_row_count
from batch_manifests
left join counted using (manifest_file)
