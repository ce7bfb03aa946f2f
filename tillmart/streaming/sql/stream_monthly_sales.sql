SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, category, count(*) AS line_count,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales,
       count(*) FILTER (load_date - order_date > 90) AS late_lines,
       coalesce(sum(sales) FILTER (load_date - order_date > 90), 0)::DECIMAL(24, 2) AS late_sales
FROM {{cleansed_rows}}
WHERE order_date IS NOT NULL
GROUP BY ALL
