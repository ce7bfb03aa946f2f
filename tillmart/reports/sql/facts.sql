-- Every order line whose order, product and customer exist, with their columns.
SELECT id_item, id_pedido, order_id, order_date, ship_date, created_at, nullif(trim(ship_mode, ' '), '') AS ship_mode,
       year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, month(order_date)::INT AS month,
       date_trunc('month', order_date)::DATE AS month_start,
       customer_id, customer_name, segment, country, city, state, postal_code, region,
       product_id, product_name, category, sub_category, quantidade, valor_total AS sales
FROM pedido_item JOIN pedido USING (id_pedido) JOIN produto USING (id_produto) JOIN cliente USING (id_cliente)
