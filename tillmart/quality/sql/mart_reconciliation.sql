WITH lines AS (
    SELECT *, CASE WHEN order_id IS NULL THEN 'order' WHEN customer_id IS NULL THEN 'customer'
                   WHEN product_id IS NULL THEN 'product' END AS missing
    FROM pedido_item LEFT JOIN pedido USING (id_pedido) LEFT JOIN cliente USING (id_cliente)
    LEFT JOIN produto USING (id_produto)
)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(*) AS source_lines, sum(valor_total)::DECIMAL(24, 2) AS source_sales,
       count(*) FILTER (missing IS NULL) AS mart_lines,
       coalesce(sum(valor_total) FILTER (missing IS NULL), 0)::DECIMAL(24, 2) AS mart_sales,
       count(*) FILTER (missing = 'order') AS no_order, count(*) FILTER (missing = 'customer') AS no_customer,
       count(*) FILTER (missing = 'product') AS no_product
FROM lines
GROUP BY ALL
