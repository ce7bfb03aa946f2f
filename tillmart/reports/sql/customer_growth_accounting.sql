WITH active AS (SELECT customer_id, month_start, sum(sales) AS sales FROM {{facts}} GROUP BY ALL),
kinds AS (
    SELECT now.*, CASE WHEN now.month_start = min(now.month_start) OVER (PARTITION BY now.customer_id) THEN 'new'
                       WHEN earlier.month_start IS NOT NULL THEN 'retained' ELSE 'returning' END AS kind
    FROM active now
    LEFT JOIN active earlier
        ON earlier.customer_id = now.customer_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
),
lapsed AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS missed FROM active
    EXCEPT SELECT customer_id, month_start FROM active
)
SELECT year(month_start)::INT AS year, month(month_start)::INT AS month, count(kind) AS buyers,
       count(*) FILTER (kind = 'new') AS new_buyers, count(*) FILTER (kind = 'retained') AS retained_buyers,
       count(*) FILTER (kind = 'returning') AS returning_buyers,
       sum(if(kind = 'new', sales, 0))::DECIMAL(24, 2) AS new_sales,
       sum(if(kind = 'retained', sales, 0))::DECIMAL(24, 2) AS retained_sales,
       sum(if(kind = 'returning', sales, 0))::DECIMAL(24, 2) AS returning_sales,
       (SELECT count(*) FROM lapsed WHERE missed = month_start) AS lapsed_buyers
FROM {{fact_months}} LEFT JOIN kinds USING (month_start)
GROUP BY month_start
