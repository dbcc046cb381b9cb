select
    document_id,
    stored.event_id as snapshot_event_id,
    truth.event_id as history_event_id,
    count(*) filter (change_type in ('insert', 'update')) as missing_fact_rows,
    count(*) filter (change_type in ('delete', 'update')) as surplus_fact_rows,
    truth.operation = 'delete' and surplus_fact_rows > 0 as withdrawn_but_present
from {latest_submissions} as truth
left join {latest_submissions:last_build_deliveries} as stored using (document_id)
left join {fact_change_set} using (document_id)
group by document_id, stored.event_id, truth.event_id, truth.operation
having stored.event_id is distinct from truth.event_id or count(change_type) > 0
