SELECT order_id, customer_id, order_date, ship_date, ship_mode, false AS is_new
FROM pedido LEFT JOIN cliente USING (id_cliente)
UNION ALL
SELECT * EXCLUDE (load_date), true
FROM {{staged_headers}} ANTI JOIN pedido USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY customer_id, order_date, ship_date NULLS LAST, ship_mode NULLS LAST) = 1
