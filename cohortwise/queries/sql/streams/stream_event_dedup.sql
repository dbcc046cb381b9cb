select
    event_id, document_id, operation, source_version, source_updated_at, batch_id, source_file,
    source_file_row_number, loaded_at
from {typed_changes}
