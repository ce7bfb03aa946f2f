SELECT id_pedido FROM pedido WHERE order_id IN (SELECT trim(order_id, ' ') FROM order_deletions)
