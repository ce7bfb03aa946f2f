-- Every stored order with the sum of all its lines.
SELECT *, (SELECT coalesce(sum(valor_total), 0) FROM pedido_item WHERE id_pedido = pedido.id_pedido)::DECIMAL(24, 2)
              AS order_value
FROM pedido
