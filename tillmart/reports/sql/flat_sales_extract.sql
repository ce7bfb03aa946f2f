SELECT id_item, order_id, order_date, year AS order_year, quarter AS order_quarter, month AS order_month,
       isodow(order_date) >= 6 AS ordered_on_weekend,
       ship_date, year(ship_date)::INT AS ship_year, month(ship_date)::INT AS ship_month,
       (ship_date - order_date)::INT AS days_to_ship, ship_mode,
       customer_id, customer_name, segment, country, city, state, postal_code, region,
       product_id, product_name, category, sub_category, sales
FROM {{facts}}
