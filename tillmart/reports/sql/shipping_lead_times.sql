WITH orders AS (
    SELECT nullif(trim(ship_mode, ' '), '') AS ship_mode, year(order_date)::INT AS year, ship_date - order_date AS days
    FROM pedido
),
groups AS (
    SELECT ship_mode, year, count(*) AS order_count, count(*) FILTER (days IS NULL) AS unshipped,
           count(*) FILTER (days < 0) AS shipped_before_order,
           list(days::INT ORDER BY days) FILTER (days >= 0) AS sorted
    FROM orders GROUP BY ALL
)
SELECT * EXCLUDE (sorted), list_avg(sorted) AS mean_days, sorted[(len(sorted) + 1) // 2] AS median_days,
       sorted[(9 * len(sorted) + 9) // 10] AS p90_days, sorted[-1] AS max_days
FROM groups
