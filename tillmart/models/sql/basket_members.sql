SELECT DISTINCT id_pedido, product_id FROM pedido_item JOIN produto USING (id_produto)
