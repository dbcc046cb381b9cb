with announced as (
    select data_file, count(*) as manifests, last(row_count order by uploaded_at, manifest_file) as expected_lines
    from batch_manifests
    where data_file is not null
    group by data_file
)
select
    data_file,
    coalesce(lines, 0) as received_lines,
    coalesce(manifests, 0) as manifest_count,
    expected_lines,
    case
        when manifests is null then 'no_manifest'
        when lines is null then 'no_data'
        when coalesce(expected_lines, 0) < 1 then 'bad_manifest'
        else ['short', 'complete', 'excess'][2 + sign(lines - expected_lines)]
    end as state
from announced
full join (select data_file, count(*) as lines from batch_lines group by data_file) using (data_file)
