SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM {{facts}}
UNION ALL SELECT 'dim_customer', count(*), NULL FROM cliente
UNION ALL SELECT 'dim_product', count(*), NULL FROM produto
UNION ALL SELECT 'dim_date', count(*), NULL FROM {{dim_date_load}}
UNION ALL SELECT 'dim_ship_mode', count(*), NULL FROM {{dim_ship_mode_load}}
