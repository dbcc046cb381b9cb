select
    sent ->> 'event_id' as event_id,
    sent ->> 'collection' as collection_name,
    sent ->> 'document_id' as document_id,
    sent ->> 'operation' as operation,
    try_cast(sent ->> 'source_version' as bigint) as source_version,
    times[1] as source_updated_at,
    times[2] as extracted_at,
    sent ->> 'batch_id' as batch_id,
    sent ->> 'region' as region,
    sent ->> 'schema_version' as schema_version,
    sent ->> '$.payload.trust_id' as trust_id,
    sent ->> '$.payload.school_id' as school_id,
    sent ->> '$.payload.school_classification' as school_classification,
    sent ->> '$.payload.year_group' as year_group,
    sent ->> '$.payload.survey_period' as survey_period,
    times[3] as submitted_at,
    case when json_type(sent, '$.payload.answers') = 'OBJECT' then sent ->> '$.payload.answers' end as answers,
    len(json_keys(answers))::int as answer_count,
    source_file,
    source_file_row_number,
    loaded_at,
    load_run_id,
    sent
from {judged_deliveries}
where reason is null
