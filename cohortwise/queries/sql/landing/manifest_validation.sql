with files as (
    select
        data_file,
        string_agg(line_text || e'\n', '' order by line_number) as content,
        first(sent order by line_number) as opening
    from {judged_lines}
    group by data_file
),
keyed as (
    select
        *,
        coalesce(
            landing_key,
            'region=' || nullif(regexp_extract(opening ->> 'region', '^[a-z0-9_-]+$'), '')
            || '/collection=' || nullif(regexp_extract(opening ->> 'collection', '^[a-z0-9_-]+$'), '')
            || '/date=' || nullif(regexp_extract(opening ->> 'source_updated_at', '^\d{4}-\d\d-\d\d'), '')
            || '/batch_id=' || batch_id || '/submissions.ndjson.gz',
            ''
        ) as wanted
    from batch_manifests
    left join files using (data_file)
)
select
    manifest_file,
    case
        when regexp_full_match(batch_id, '[A-Za-z0-9_-]+') is not true then 'batch_id'
        when regexp_full_match(schema_version, '\d+\.\d+\.\d+') is not true then 'schema_version'
        when regexp_full_match(data_file, '[A-Za-z0-9_.-]+') is not true then 'data_file'
        when coalesce(row_count, 0) < 1 then 'row_count'
        when content is null then 'missing_file'
        when data_file_sha256 is distinct from sha256(content) then 'checksum'
        when row_count is distinct from len(string_split(nullif(rtrim(content, e' \t\r\n'), ''), e'\n'))
            then 'line_count'
        when not starts_with(wanted, 'region=uk/collection=survey_submissions/')
            or not contains(wanted, '/batch_id=' || batch_id || '/')
            or not ends_with(wanted, '/submissions.ndjson.gz')
            or contains(wanted, '..') then 'key'
        else 'ok'
    end as status,
    if(status = 'ok', wanted, null) as data_key
from keyed
