with objects as (
    select source_file, loaded_at, unnest(['envelope', 'payload']) as level, unnest([sent, sent -> 'payload']) as body
    from {judged_deliveries}
),
members as (
    select * exclude (body), unnest(json_keys(body)) as field_name, unnest(json_type(body, '$.*')) as kind
    from objects
    where json_type(body) = 'OBJECT'
)
select
    level, field_name,
    case when kind = 'VARCHAR' then 'string' when kind in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
        else lower(kind) end as json_type,
    count(*) as delivery_count,
    count(distinct source_file) as file_count,
    min(loaded_at) as first_loaded_at,
    max(loaded_at) as last_loaded_at
from members
group by all
