select
    batch_id,
    count(*) as raw_row_count,
    count(*) filter (revision = '1.1') as schema_drift_row_count,
    count(*) filter (revision <> '1.1') as other_revision_row_count
from (
    select sent ->> 'batch_id' as batch_id, sent ->> '$.producer_metadata.contract_revision' as revision
    from {judged_deliveries}
)
group by batch_id
