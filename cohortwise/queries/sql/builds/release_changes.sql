with paired as (
    select trust_id, dataset, earlier.content as old, later.content as new
    from {published_rows:last_build_deliveries} as earlier
    full join {published_rows} as later using (trust_id, dataset, key)
)
select
    trust_id, dataset,
    count(old) as first_rows,
    count(new) as current_rows,
    count(new) filter (old is null) as added_rows,
    count(*) filter (old <> new) as changed_rows,
    count(old) filter (new is null) as removed_rows,
    latest_source_updated_at as source_watermark
from {tenant_publication}
join {data_freshness} using (trust_id)
left join paired using (trust_id, dataset)
group by all
