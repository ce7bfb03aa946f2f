SELECT row_id, trim(order_id, ' ') AS order_id, order_date, ship_date, nullif(trim(ship_mode, ' '), '') AS ship_mode,
       regexp_replace(customer_id, '[ \t-\r]', '', 'g') AS customer_id,
       nullif(trim(COLUMNS('^(customer_name|segment|country|city|state|postal_code|region)$'), ' '), '') AS '\1',
       regexp_replace(product_id, '[ \t-\r]', '', 'g') AS product_id,
       nullif(trim(COLUMNS('^(category|sub_category|product_name)$'), ' '), '') AS '\1',
       sales, load_date
FROM sales_raw
