SELECT grouping(year, region, segment, category, ship_mode)::INT AS level_code,
       year, region, segment, category, ship_mode,
       count(*) AS line_count, count(DISTINCT id_pedido) AS order_count, sum(sales)::DECIMAL(24, 2) AS total_sales
FROM {{facts}}
GROUP BY CUBE (year, region, segment, category, ship_mode)
