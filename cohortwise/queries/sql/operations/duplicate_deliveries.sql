with repeated as (
    select *, row_number() over () as delivery
    from {valid_deliveries}
    qualify count(*) over (partition by event_id) > 1
),
payloads as (
    select delivery, list((node.fullkey, node.type, node.atom::varchar) order by node.fullkey) as nodes
    from repeated, json_tree(sent -> 'payload') as node
    group by delivery
)
select
    event_id,
    count(*) as physical_delivery_count,
    count(distinct source_file) as file_count,
    first(source_file order by loaded_at, source_file) as first_source_file,
    min(loaded_at) as first_loaded_at,
    max(loaded_at) as last_loaded_at,
    1::bigint as logical_event_count,
    count(distinct coalesce(nodes, [])) > 1 as payload_differs
from repeated
left join payloads using (delivery)
group by event_id
