select event.*
from {first_deliveries} as event
join (
    select max((source_version, source_updated_at, event_id))[3] as event_id
    from {first_deliveries}
    group by document_id
) using (event_id)
