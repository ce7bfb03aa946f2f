-- Ids are unique in the given tables, so an id repeats only when its row is offered again after it was stored.
WITH customers AS (
    SELECT id_cliente AS id, count(*) OVER (PARTITION BY customer_id) > 1 AS twin, false AS orphan FROM cliente),
products AS (
    SELECT id_produto AS id, count(*) OVER (PARTITION BY product_id) > 1 AS twin, false AS orphan FROM produto),
orders AS (
    SELECT id_pedido AS id, count(*) OVER (PARTITION BY order_id) > 1 AS twin,
           id_cliente NOT IN (SELECT id FROM customers WHERE NOT twin) AS orphan
    FROM pedido),
lines AS (
    SELECT id_item AS id, false AS twin, id_pedido NOT IN (SELECT id FROM orders WHERE NOT twin AND NOT orphan)
           OR id_produto NOT IN (SELECT id FROM products WHERE NOT twin) AS orphan
    FROM pedido_item),
judged AS (
    SELECT 'cliente' AS table_name, * FROM customers UNION ALL SELECT 'produto', * FROM products
    UNION ALL SELECT 'pedido', * FROM orders UNION ALL SELECT 'pedido_item', * FROM lines),
counted AS (
    SELECT table_name, count(id) AS offered, count(id) FILTER (twin) AS twins, count(id) FILTER (orphan) AS orphans,
           count(id) FILTER (NOT twin AND NOT orphan) AS sound
    FROM (SELECT unnest(['cliente', 'produto', 'pedido', 'pedido_item']) AS table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name)
SELECT 'first' AS phase, table_name, offered AS offered_rows, 0::BIGINT AS repeated_ids, twins AS repeated_keys,
       orphans AS missing_parents, offered - sound AS offending_rows, offered > sound AS was_refused,
       sound AS stored_rows
FROM counted
UNION ALL
SELECT 'again', table_name, offered, sound, if(table_name = 'pedido_item', 0, twins + sound), orphans, offered,
       offered > 0, sound
FROM counted
