select
    upload.manifest_file,
    case
        when status <> 'ok' then 'invalid'
        when upload.manifest_file = owner.manifest_file then 'publish'
        when upload.data_file_sha256 = owner.data_file_sha256 then 'noop'
        else 'reject'
    end as action,
    data_key,
    regexp_replace(data_key, '[^/]+$', 'manifest.json') as manifest_key,
    nullif((select count(*) from batch_lines where data_file = owner.data_file), 0) as stored_line_count
from batch_manifests as upload
join {manifest_validation} using (manifest_file)
left join {key_owners} as owner using (data_key)
