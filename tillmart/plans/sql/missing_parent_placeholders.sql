SELECT *, 'unknown ' || stored_id AS business_key
FROM (SELECT 'customer' AS entity, id_cliente AS stored_id FROM pedido ANTI JOIN cliente USING (id_cliente)
      UNION SELECT 'product', id_produto FROM pedido_item ANTI JOIN produto USING (id_produto))
