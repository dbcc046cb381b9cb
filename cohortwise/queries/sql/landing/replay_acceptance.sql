with files as (
    select
        source_file,
        count(*) as delivered_rows,
        count(reason) as invalid_rows,
        count(*) filter ((sent ->> '$.producer_metadata.contract_revision') = '1.1') as drift_rows
    from {judged_deliveries:extended_deliveries}
    where source_file not in (select source_file from raw_deliveries)
    group by source_file
)
select
    source_file, delivered_rows, invalid_rows,
    coalesce(events, 0) as new_event_rows,
    delivered_rows - invalid_rows - new_event_rows as replayed_rows,
    coalesce(winners, 0) as winning_rows,
    drift_rows
from files
left join (select source_file, count(*) as events from {first_deliveries:extended_deliveries} group by all)
    using (source_file)
left join (select source_file, count(*) as winners from {winning_events:extended_deliveries} group by all)
    using (source_file)
