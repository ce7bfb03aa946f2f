SELECT order_id, order_date, if(ship_date >= order_date, ship_date - order_date, NULL)::INT AS actual_days
FROM pedido JOIN cliente USING (id_cliente)
QUALIFY year(order_date) = max(year(order_date)) OVER ()
