WITH orders AS (SELECT *, date_trunc('month', order_date) AS placed FROM pedido JOIN cliente USING (id_cliente)),
months AS (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 MONTH)) AS shown FROM orders),
periods AS (SELECT *, date_diff('month', placed, shown) BETWEEN 0 AND 11 AS inside FROM orders, months)
SELECT segment, year(shown)::INT AS year, month(shown)::INT AS month, count(*) FILTER (inside) AS order_count,
       count(DISTINCT id_cliente) FILTER (inside) AS active_customers
FROM periods
GROUP BY ALL
