select *
from (
    select
        export_file,
        record_number,
        unnest(range(len(fields)))::int as field_position,
        unnest(fields) as cell_value,
        len(fields)::int as field_count
    from {export_fields}
)
where cell_value <> ''
