WITH facts AS {{facts}}
SELECT customer_id, ((SELECT max(order_date) FROM facts) - max(order_date))::INT AS recency_days,
       count(DISTINCT id_pedido) AS order_count, sum(sales)::DECIMAL(24, 2) AS total_sales
FROM facts
GROUP BY customer_id
