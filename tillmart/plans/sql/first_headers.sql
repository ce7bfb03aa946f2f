SELECT * FROM {{staged_headers}}
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY load_date, customer_id, order_date, ship_date NULLS LAST, ship_mode NULLS LAST) = 1
