with recursive deliveries as (
    select distinct event_id, source_file from {valid_deliveries}
),
links as (
    select distinct one.source_file, other.source_file as linked_file
    from deliveries as one
    join deliveries as other using (event_id)
),
reachable as (
    select source_file, source_file as origin from links
    union
    select linked_file, origin from reachable join links using (source_file) where origin < linked_file
),
members as (
    select source_file, min(origin) as group_file from reachable group by source_file
)
select source_file, group_file, group_file_count, group_event_count
from members
join (
    select group_file, count(distinct source_file) as group_file_count, count(distinct event_id) as group_event_count
    from members
    join deliveries using (source_file)
    group by group_file
) using (group_file)
