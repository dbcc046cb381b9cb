select source_file, source_file_row_number, loaded_at, reason, envelope
from {judged_deliveries}
where reason is not null
