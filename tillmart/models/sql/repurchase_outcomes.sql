WITH orders AS (SELECT *, max(order_date) OVER () - 180 AS cutoff FROM pedido JOIN cliente USING (id_cliente))
SELECT customer_id, count(*) FILTER (order_date <= cutoff) AS order_count,
       (min(cutoff - order_date) FILTER (order_date <= cutoff))::INT AS recency_days,
       bool_or(order_date > cutoff) AS ordered_again
FROM orders
GROUP BY customer_id
HAVING order_count > 0
