WITH versions AS MATERIALIZED {{customer_history}}
SELECT past.region AS region_then, latest.region AS region_now, count(*) AS line_count,
       coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM {{cleansed_rows}} sold
JOIN versions past USING (customer_id)
JOIN versions latest USING (customer_id)
WHERE latest.is_current AND order_date IS NOT NULL
  AND (past.version_no = 1 OR past.valid_from <= order_date) AND (past.is_current OR order_date < past.valid_to)
GROUP BY ALL
