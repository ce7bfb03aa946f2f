SELECT 'staging' AS table_schema, 'sales_raw' AS table_name, count(*) AS row_count FROM sales_raw
UNION ALL SELECT 'oltp', 'cliente', count(*) FROM cliente
UNION ALL SELECT 'oltp', 'produto', count(*) FROM produto
UNION ALL SELECT 'oltp', 'pedido', count(*) FROM pedido
UNION ALL SELECT 'oltp', 'pedido_item', count(*) FROM pedido_item
UNION ALL SELECT 'dw', unnest(['dim_customer', 'dim_product', 'dim_date', 'dim_ship_mode', 'fact_sales']), 0
ORDER BY table_schema, table_name
