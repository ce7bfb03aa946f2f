SELECT row_id, load_date, order_id, product_id, sales,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN known_id IS NULL THEN 'unknown_order'
            WHEN product_id IS NULL THEN 'no_product_id' END AS reason
FROM sales_raw
LEFT JOIN (SELECT DISTINCT order_id AS known_id FROM {{order_insert_if_absent}}) ON known_id = trim(order_id, ' ')
WHERE reason IS NOT NULL
