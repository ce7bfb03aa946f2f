SELECT order_id, customer_id, order_date, ship_date, ship_mode, load_date
FROM {{cleansed_rows}}
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
