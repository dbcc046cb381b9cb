select export_file, record_number, trimmed, file_sha256
from {export_fields}
join {export_validation} using (export_file)
join export_register using (export_file)
where status = 'ok' and record_number >= 3
