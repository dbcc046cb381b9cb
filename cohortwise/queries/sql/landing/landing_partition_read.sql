with filed as (
    select data_file, unnest(regexp_extract(
        data_key,
        '^region=([^/]+)/collection=([^/]+)/date=([^/]+)/batch_id=([^/]+)/submissions\.ndjson\.gz$',
        ['region', 'collection_name', 'landing_date', 'batch_id']
    ))
    from {key_owners}
)
select
    region, collection_name, landing_date, batch_id,
    count(*) filter (line_text <> '') as line_count,
    count(*) filter ((sent ->> 'operation') = 'upsert') as upsert_lines,
    count(*) filter ((sent ->> 'operation') = 'delete') as delete_lines
from filed
join {judged_lines} using (data_file)
where landing_date between '2025-07-01' and '2025-07-30'
group by all
