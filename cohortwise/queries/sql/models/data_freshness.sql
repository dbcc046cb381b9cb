select
    trust_id,
    max(loaded_at) as last_loaded_at,
    max(source_updated_at) as latest_source_updated_at,
    count(*) as logical_event_count
from {first_deliveries}
group by trust_id
having trust_id is not null
