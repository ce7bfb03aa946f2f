WITH remaining AS MATERIALIZED (
    FROM {{order_insert_if_absent}}
    ANTI JOIN (SELECT trim(order_id, ' ') AS order_id FROM order_deletions) USING (order_id)),
customers AS (
    SELECT false AS is_new, * EXCLUDE (id_cliente) FROM cliente
    UNION ALL BY NAME SELECT true AS is_new, * EXCLUDE (action) FROM {{customer_upsert}}),
products AS (
    SELECT false AS is_new, * EXCLUDE (id_produto) FROM produto
    UNION ALL BY NAME SELECT true AS is_new, * EXCLUDE (action) FROM {{product_upsert}}),
sold AS (
    SELECT false AS is_new, order_id, customer_id, product_id, order_date, ship_date, ship_mode, sales FROM {{facts}}
    UNION ALL
    SELECT true, order_id, customer_id, product_id, order_date, ship_date, nullif(trim(ship_mode, ' '), ''), valor_total
    FROM {{facts_after_update}}),
entries(table_name, business_key, is_new, content, sales) AS (
    SELECT 'fact_sales', order_id, is_new, [customer_id, product_id, order_date::TEXT, ship_date::TEXT, ship_mode], sales
    FROM sold
    UNION ALL
    SELECT 'dim_customer', customer_id, is_new, [customer_name, segment, country, city, state, postal_code, region], NULL
    FROM customers
    UNION ALL SELECT 'dim_product', product_id, is_new, [product_name, category, sub_category], NULL FROM products
    UNION ALL SELECT 'dim_ship_mode', ship_mode, false, NULL, NULL FROM {{dim_ship_mode_load}}
    UNION ALL SELECT 'dim_ship_mode', ship_mode, true, NULL, NULL
    FROM (WITH pedido AS (FROM remaining) FROM {{dim_ship_mode_load}})
    UNION ALL SELECT 'dim_date', date_sk::TEXT, false, NULL, NULL FROM {{dim_date_load}}
    UNION ALL SELECT 'dim_date', date_sk::TEXT, true, NULL, NULL
    FROM (WITH pedido AS (FROM remaining) FROM {{dim_date_load}})),
counted AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM entries GROUP BY ALL)
SELECT table_name, business_key,
       CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       sum(was)::BIGINT AS old_rows, sum(now)::BIGINT AS new_rows,
       sum(sales * was)::DECIMAL(24, 2) AS old_sales, sum(sales * now)::DECIMAL(24, 2) AS new_sales
FROM counted
GROUP BY table_name, business_key
HAVING bool_or(was != now)
