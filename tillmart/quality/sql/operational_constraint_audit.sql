SELECT 'pedido_item' AS table_name, 'computed' AS check_name, 'valor_total' AS column_name,
       count(*) FILTER (valor_total IS DISTINCT FROM quantidade::HUGEINT * preco_unitario) AS violations
FROM pedido_item
UNION ALL SELECT 'cliente', 'unique', 'id_cliente', count(id_cliente) - count(DISTINCT id_cliente) FROM cliente
UNION ALL SELECT 'cliente', 'unique', 'customer_id', count(customer_id) - count(DISTINCT customer_id) FROM cliente
UNION ALL SELECT 'produto', 'unique', 'id_produto', count(id_produto) - count(DISTINCT id_produto) FROM produto
UNION ALL SELECT 'produto', 'unique', 'product_id', count(product_id) - count(DISTINCT product_id) FROM produto
UNION ALL SELECT 'pedido', 'unique', 'id_pedido', count(id_pedido) - count(DISTINCT id_pedido) FROM pedido
UNION ALL SELECT 'pedido', 'unique', 'order_id', count(order_id) - count(DISTINCT order_id) FROM pedido
UNION ALL SELECT 'pedido_item', 'unique', 'id_item', count(id_item) - count(DISTINCT id_item) FROM pedido_item
UNION ALL SELECT 'cliente', 'not_null', 'id_cliente', count(*) - count(id_cliente) FROM cliente
UNION ALL SELECT 'cliente', 'not_null', 'customer_id', count(*) - count(customer_id) FROM cliente
UNION ALL SELECT 'produto', 'not_null', 'id_produto', count(*) - count(id_produto) FROM produto
UNION ALL SELECT 'produto', 'not_null', 'product_id', count(*) - count(product_id) FROM produto
UNION ALL SELECT 'pedido', 'not_null', 'id_pedido', count(*) - count(id_pedido) FROM pedido
UNION ALL SELECT 'pedido', 'not_null', 'order_id', count(*) - count(order_id) FROM pedido
UNION ALL SELECT 'pedido', 'not_null', 'id_cliente', count(*) - count(id_cliente) FROM pedido
UNION ALL SELECT 'pedido', 'not_null', 'order_date', count(*) - count(order_date) FROM pedido
UNION ALL SELECT 'pedido_item', 'not_null', 'id_item', count(*) - count(id_item) FROM pedido_item
UNION ALL SELECT 'pedido_item', 'not_null', 'id_pedido', count(*) - count(id_pedido) FROM pedido_item
UNION ALL SELECT 'pedido_item', 'not_null', 'id_produto', count(*) - count(id_produto) FROM pedido_item
UNION ALL SELECT 'pedido_item', 'not_null', 'quantidade', count(*) - count(quantidade) FROM pedido_item
UNION ALL SELECT 'pedido_item', 'not_null', 'preco_unitario', count(*) - count(preco_unitario) FROM pedido_item
UNION ALL SELECT 'pedido', 'foreign_key', 'id_cliente', count(id_cliente)
          FROM pedido ANTI JOIN cliente USING (id_cliente)
UNION ALL SELECT 'pedido_item', 'foreign_key', 'id_pedido', count(id_pedido)
          FROM pedido_item ANTI JOIN pedido USING (id_pedido)
UNION ALL SELECT 'pedido_item', 'foreign_key', 'id_produto', count(id_produto)
          FROM pedido_item ANTI JOIN produto USING (id_produto)
