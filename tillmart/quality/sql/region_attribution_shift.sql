WITH lines AS (
    SELECT *, max(region) OVER (PARTITION BY customer_id) AS customer_region
    FROM {{cleansed_rows}} WHERE customer_id IS NOT NULL
)
SELECT region AS line_region, customer_region, region IS DISTINCT FROM customer_region AS is_moved,
       count(*) AS line_count, count(DISTINCT customer_id) AS customer_count,
       sum(coalesce(sales, 0))::DECIMAL(24, 2) AS total_sales
FROM lines
GROUP BY ALL
