select * from raw_deliveries where loaded_at < timestamptz '2025-03-15 00:00:00+00'
