SELECT * FROM dim_date
