SELECT id_item, order_id AS dd_order_id, customer_id, product_id, strftime(order_date, '%Y%m%d')::INT AS order_date_sk,
       strftime(ship_date, '%Y%m%d')::INT AS ship_date_sk, ship_mode, sales
FROM {{facts}}
