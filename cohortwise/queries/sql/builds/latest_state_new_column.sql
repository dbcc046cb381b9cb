select
    document_id, event_id, operation, source_version, loaded_at,
    if(loaded_at < timestamp '2025-03-15', null, sent ->> '$.producer_metadata.contract_revision')
        as contract_revision
from {winning_events}
