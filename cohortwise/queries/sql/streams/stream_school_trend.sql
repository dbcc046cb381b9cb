select * from {school_trend}
