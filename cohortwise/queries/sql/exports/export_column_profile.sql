with frequencies as (
    select field_position::int as field_position, cell, count(*) as occurrences
    from (select unnest(range(569)) as field_position, unnest(trimmed) as cell from {accepted_responses})
    group by all
)
select
    field_position,
    coalesce(sum(occurrences) filter (cell <> ''), 0)::bigint as filled_count,
    coalesce(sum(occurrences) filter (cell = ''), 0)::bigint as blank_count,
    count(*) filter (cell <> '') as distinct_values,
    max(length(cell))::int as longest_value,
    coalesce(max(occurrences) filter (cell <> ''), 0) as top_value_count
from frequencies
group by field_position
