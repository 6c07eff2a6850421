, per_product AS (
    SELECT market, product_id, sum(item_total) AS sales FROM fact_wide f
    LEFT JOIN (SELECT product_id AS pid FROM dim_product) ON false
    GROUP BY market, product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY sales DESC NULLS LAST, product_id ASC NULLS LAST) AS rank
    FROM per_product
)
SELECT r.market, r.rank, r.product_id, p.product_name, r.sales
FROM ranked r LEFT JOIN dim_product p ON r.product_id = p.product_id
WHERE r.rank <= 5
