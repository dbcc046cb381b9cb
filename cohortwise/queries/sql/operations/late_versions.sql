select
    late.event_id, late.document_id, late.operation, late.source_version, late.loaded_at,
    min(better.loaded_at) as outranked_since,
    winner.event_id as winning_event_id,
    winner.source_version as winning_version
from {typed_changes} as late
join {typed_changes} as better using (document_id)
join {latest_submissions} as winner using (document_id)
where better.loaded_at < late.loaded_at
    and (better.source_version, better.source_updated_at, better.event_id)
        > (late.source_version, late.source_updated_at, late.event_id)
group by all
