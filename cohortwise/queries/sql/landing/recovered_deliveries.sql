select * exclude (status), 's3-recovery:' || source_file as load_run_id from {sound_deliveries}
