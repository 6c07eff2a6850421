SELECT order_city, order_state, order_country, order_region, market, count(*) AS lines,
    min(latitude) AS lat_min, max(latitude) AS lat_max, min(longitude) AS lon_min, max(longitude) AS lon_max
FROM staged WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY order_city, order_state, order_country, order_region, market
HAVING max(latitude) - min(latitude) > 0.05 OR max(longitude) - min(longitude) > 0.05
