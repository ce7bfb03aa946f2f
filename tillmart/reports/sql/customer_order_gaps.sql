SELECT order_id, customer_id, order_date, row_number() OVER in_turn AS order_no,
       (order_date - lag(order_date) OVER in_turn)::INT AS days_since_previous, order_value,
       (sum(order_value) OVER in_turn)::DECIMAL(24, 2) AS running_value
FROM {{valued_orders}} JOIN cliente USING (id_cliente)
WINDOW in_turn AS (PARTITION BY id_cliente ORDER BY order_date, id_pedido)
