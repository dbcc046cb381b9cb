select
    document_id, event_id, operation, source_version, source_updated_at, batch_id, trust_id, school_id,
    school_classification, year_group, survey_period, submitted_at, answer_count, source_file,
    source_file_row_number, loaded_at
from {winning_events}
