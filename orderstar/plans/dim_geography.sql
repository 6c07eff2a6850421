SELECT * FROM dim_geography
