SELECT order_id, product_id, 1 AS quantidade, coalesce(sales, 0)::DECIMAL(14, 2) AS preco_unitario,
       preco_unitario AS valor_total
FROM {{cleansed_rows}} SEMI JOIN {{order_insert_if_absent}} USING (order_id)
WHERE product_id IS NOT NULL
