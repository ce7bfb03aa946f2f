WITH phases AS (
    SELECT 'before_reload' AS phase, order_id, order_date, ship_date, region, category, sales FROM {{facts}}
    UNION ALL
    SELECT 'after_reload', order_id, order_date, ship_date, region, category, valor_total FROM {{normalize_staging}}
)
SELECT phase, date_role, year(dated)::INT AS year, month(dated)::INT AS month, region, category,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(sales)::DECIMAL(24, 2) AS total_sales
FROM (SELECT *, unnest(['order', 'ship']) AS date_role, unnest([order_date, ship_date]) AS dated FROM phases)
GROUP BY ALL
