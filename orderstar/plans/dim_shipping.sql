SELECT * FROM dim_shipping
