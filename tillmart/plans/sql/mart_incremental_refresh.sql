WITH facts AS (SELECT *, created_at::DATE = (SELECT max(created_at)::DATE FROM pedido) AS is_new FROM {{facts}})
SELECT year, month, count(*) AS line_count, sum(sales)::DECIMAL(24, 2) AS total_sales,
       count(*) FILTER (is_new) AS added_lines, coalesce(sum(sales) FILTER (is_new), 0)::DECIMAL(24, 2) AS added_sales
FROM facts
GROUP BY ALL
