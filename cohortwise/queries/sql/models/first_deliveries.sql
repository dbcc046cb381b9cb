select *
from {valid_deliveries}
qualify row_number() over (partition by event_id order by loaded_at, source_file, source_file_row_number) = 1
