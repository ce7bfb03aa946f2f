SELECT year, sub_category, count(*) AS line_count, count(*) FILTER (sales < 0) AS refund_lines,
       sum(greatest(sales, 0))::DECIMAL(24, 2) AS gross_sales, sum(greatest(-sales, 0))::DECIMAL(24, 2) AS refunds,
       refunds::DOUBLE / nullif(gross_sales, 0)::DOUBLE AS refund_rate
FROM {{facts}}
GROUP BY year, sub_category
