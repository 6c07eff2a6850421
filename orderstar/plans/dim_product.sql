SELECT * FROM dim_product
