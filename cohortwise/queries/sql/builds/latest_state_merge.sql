select
    document_id, final.event_id, final.operation, final.source_version, final.source_updated_at, final.trust_id,
    final.school_id, final.survey_period, final.source_file, final.loaded_at,
    case when one.event_id is not null then 1 when two.event_id is not null then 2 else 3 end as inserted_in_run,
    case final.event_id when one.event_id then 1 when two.event_id then 2 else 3 end as changed_in_run
from {latest_submissions} as final
left join {latest_submissions:first_build_deliveries} as one using (document_id)
left join {latest_submissions:last_build_deliveries} as two using (document_id)
