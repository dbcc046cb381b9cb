with ranked as (
    select *, rank() over (partition by document_id order by source_version, source_updated_at, event_id) as strength
    from {typed_changes}
),
followed as (
    select
        document_id,
        max(strength) over (partition by document_id order by loaded_at, source_file, source_file_row_number) as leader
    from ranked
)
select
    document_id, event_id, source_version, source_updated_at, trust_id, school_id,
    operation = 'upsert' as is_live,
    count(*) as event_count,
    count(distinct leader) as winner_changes
from {latest_submissions}
join followed using (document_id)
group by all
