select distinct on (data_key) data_key, manifest_file, data_file, data_file_sha256
from {manifest_validation}
join batch_manifests using (manifest_file)
where status = 'ok'
order by data_key, uploaded_at, manifest_file
