SELECT geography_id, count(*) AS rows, count(DISTINCT (order_city, order_state, order_country)) AS places
FROM dim_geography WHERE geography_id IS NOT NULL GROUP BY geography_id HAVING count(*) > 1
