WITH lines AS (
    SELECT order_id, product_id, quantidade, valor_total
    FROM pedido_item JOIN pedido USING (id_pedido) JOIN produto USING (id_produto)
    UNION ALL
    SELECT order_id, product_id, quantidade, valor_total FROM {{order_line_append}}
)
SELECT order_id, order_date, ship_date, ship_mode, customers.* EXCLUDE (action), products.* EXCLUDE (action),
       quantidade, valor_total
FROM lines
JOIN {{order_insert_if_absent}} orders USING (order_id)
JOIN {{customer_upsert}} customers USING (customer_id)
JOIN {{product_upsert}} products USING (product_id)
