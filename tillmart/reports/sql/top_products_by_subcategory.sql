SELECT year, sub_category, product_id, sum(quantidade)::BIGINT AS units, sum(sales)::DECIMAL(24, 2) AS total_sales,
       (rank() OVER (PARTITION BY year, sub_category ORDER BY sum(sales) DESC))::INT AS sales_rank
FROM {{facts}}
GROUP BY year, sub_category, product_id
QUALIFY sales_rank <= 10
