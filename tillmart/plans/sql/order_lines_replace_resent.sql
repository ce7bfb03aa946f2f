WITH resent AS (
    SELECT trim(order_id, ' ') AS order_id, count(*) AS lines, sum(coalesce(sales, 0)) AS total
    FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM sales_raw WHERE product_id IS NOT NULL)
    GROUP BY 1
),
stored AS (SELECT id_pedido, count(*) AS lines, sum(valor_total) AS total FROM pedido_item GROUP BY ALL)
SELECT order_id, resent.lines IS NOT NULL AS was_replaced, coalesce(resent.lines, stored.lines, 0) AS line_count,
       coalesce(resent.total, stored.total, 0)::DECIMAL(24, 2) AS total_sales
FROM pedido LEFT JOIN resent USING (order_id) LEFT JOIN stored USING (id_pedido)
