with dated as (
    select *, source_updated_at::date as batch_date, strftime(source_updated_at, 'batch_%Y%m%d') as daily_id
    from {typed_changes}
    where regexp_full_match(region, '[a-z0-9_-]+') and regexp_full_match(collection_name, '[a-z0-9_-]+')
)
select
    concat('region=', region, '/collection=', collection_name, '/date=', batch_date, '/batch_id=', daily_id) as folder,
    region, collection_name, batch_date,
    daily_id as batch_id,
    count(*) as row_count,
    count(distinct document_id) as distinct_document_count,
    min(source_updated_at) as min_source_updated_at,
    max(source_updated_at) as max_source_updated_at
from dated
group by region, collection_name, batch_date, daily_id
