SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, count(*) AS order_count,
       count(*) - count(created_at) AS unstamped, avg((waited <= 0)::INT) AS stored_within_0,
       avg((waited <= 7)::INT) AS stored_within_7, avg((waited <= 30)::INT) AS stored_within_30,
       max(waited)::INT AS days_to_complete
FROM (SELECT *, created_at::DATE - last_day(order_date) AS waited FROM pedido)
GROUP BY ALL
