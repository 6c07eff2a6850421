, named AS (
    SELECT *, md5(CAST(to_json([
        regexp_replace(nfc_normalize(lower(order_city)), '^\s+|\s+$', '', 'g'),
        regexp_replace(nfc_normalize(lower(order_state)), '^\s+|\s+$', '', 'g'),
        regexp_replace(nfc_normalize(lower(order_country)), '^\s+|\s+$', '', 'g')]) AS VARCHAR)) AS geography_id
    FROM staged
),
names AS (
    SELECT *, row_number() OVER (PARTITION BY geography_id ORDER BY n DESC, order_city NULLS LAST, order_state NULLS LAST, order_country NULLS LAST) AS place,
        count(*) OVER (PARTITION BY geography_id) AS spellings
    FROM (SELECT geography_id, order_city, order_state, order_country, count(*) AS n FROM named GROUP BY ALL)
),
listings AS (
    SELECT *, row_number() OVER (PARTITION BY geography_id ORDER BY n DESC, order_region NULLS LAST, market NULLS LAST) AS place
    FROM (SELECT geography_id, order_region, market, count(*) AS n FROM named GROUP BY ALL)
),
centres AS (
    SELECT geography_id, count(*) AS lines,
        CAST(round(avg(CAST(latitude AS DECIMAL(28,12))), 4) AS DOUBLE) AS latitude,
        CAST(round(avg(CAST(longitude AS DECIMAL(28,12))), 4) AS DOUBLE) AS longitude
    FROM named GROUP BY geography_id
)
SELECT geography_id, order_city, order_state, order_country, order_region, market, latitude, longitude, spellings, lines
FROM names JOIN listings USING (geography_id, place) JOIN centres USING (geography_id) WHERE place = 1
