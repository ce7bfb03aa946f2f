SELECT headers.* EXCLUDE (load_date), count(product_id) AS line_count,
       coalesce(sum(sales) FILTER (product_id IS NOT NULL), 0)::DECIMAL(24, 2) AS total_sales
FROM {{first_headers}} headers JOIN {{cleansed_rows}} lines USING (order_id)
GROUP BY ALL
