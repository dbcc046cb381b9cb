select * from raw_deliveries
union all by name
select * exclude (status), 'auto:' || source_file as load_run_id from {sound_deliveries} where status = 'new'
