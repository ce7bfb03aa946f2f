WITH totals AS (
    SELECT product_id, coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
    FROM produto LEFT JOIN {{facts}} USING (product_id) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_position,
           (sum(greatest(total_sales, 0)) OVER by_sales)::DECIMAL(24, 2) AS cumulative_sales,
           sum(greatest(total_sales, 0)) OVER () AS revenue
    FROM totals
    WINDOW by_sales AS (ORDER BY total_sales DESC, product_id)
)
SELECT * EXCLUDE (revenue),
       CASE WHEN total_sales > 0 AND cumulative_sales - total_sales < 0.8 * revenue THEN 'A'
            WHEN total_sales > 0 AND cumulative_sales - total_sales < 0.95 * revenue THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
