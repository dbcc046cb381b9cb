-- Every delivery with its envelope as strict JSON, null if it is not, and the first requirement that it fails.
with parsed as (
    select *, case when json_valid(envelope) and regexp_matches(envelope, '^\s*[{]') then envelope end as body
    from {deliveries}
),
strict as (
    select
        * exclude (body, loaded_at),
        loaded_at at time zone 'UTC' as loaded_at,
        case when body not in (
            select body from (select distinct body from parsed), json_tree(body) as node
            group by body, node.parent, node.key
            having count(*) > 1
        ) then body::json end as sent
    from parsed
),
timed as (
    select
        *,
        json_extract_string(sent, ['$.source_updated_at', '$.extracted_at', '$.payload.submitted_at']) as time_texts,
        [
            case when regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                then try_cast(regexp_replace(t, '(T[\d:.]+)$', '\1Z') as timestamptz) at time zone 'UTC'
            end
            for t in time_texts
        ] as times
    from strict
)
select
    * exclude (time_texts),
    case
        when sent is null then 'json'
        when (sent ->> 'event_id') is null then 'event_id'
        when (sent ->> 'document_id') is null then 'document_id'
        when coalesce(sent ->> 'operation', '') not in ('upsert', 'delete') then 'operation'
        when try_cast(regexp_extract(sent ->> 'source_version', '^[+-]?\d+$') as bigint) is null then 'source_version'
        when times[1] is null then 'source_updated_at'
        when times[2] is null and time_texts[2] is not null then 'extracted_at'
        when times[3] is null and time_texts[3] is not null then 'submitted_at'
    end as reason
from timed
