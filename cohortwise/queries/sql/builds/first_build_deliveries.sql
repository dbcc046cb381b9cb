select * from raw_deliveries where loaded_at < timestamptz '2024-09-01 00:00:00+00'
