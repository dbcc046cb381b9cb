select
    document_id, event_id, source_version, trust_id, school_id, school_classification, year_group, survey_period,
    submitted_at, answers, answer_count
from {winning_events}
where operation = 'upsert'
