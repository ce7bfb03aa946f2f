SELECT id_pedido, id_item, order_id, valor_total
FROM pedido FULL JOIN pedido_item USING (id_pedido)
WHERE id_pedido NOT IN {{deleted_orders}}
