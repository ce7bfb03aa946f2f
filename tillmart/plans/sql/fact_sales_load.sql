SELECT order_date_sk, ship_date_sk, dd_order_id, sales, customer_id, product_id, ship_mode FROM {{stream_sales_facts}}
