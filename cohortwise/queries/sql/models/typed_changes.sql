select * exclude (sent) from {first_deliveries}
