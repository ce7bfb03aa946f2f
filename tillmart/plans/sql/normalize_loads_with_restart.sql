WITH orders AS (
    SELECT order_id, customer_id, order_date, ship_date, ship_mode, '-infinity'::DATE AS stored_by
    FROM pedido LEFT JOIN cliente USING (id_cliente)
    UNION ALL
    SELECT * FROM {{first_headers}} ANTI JOIN pedido USING (order_id)
),
lines AS (
    SELECT order_id, valor_total FROM pedido_item JOIN pedido USING (id_pedido)
    UNION ALL
    SELECT order_id, coalesce(sales, 0) FROM {{cleansed_rows}} JOIN orders USING (order_id)
    WHERE product_id IS NOT NULL AND stored_by <= load_date
)
SELECT order_id, order_date, ship_date, ship_mode, customer_id, segment, city,
       count(valor_total) AS line_count, coalesce(sum(valor_total), 0)::DECIMAL(24, 2) AS total_sales
FROM orders LEFT JOIN {{stream_customer_upsert}} USING (customer_id) LEFT JOIN lines USING (order_id)
GROUP BY ALL
