WITH facts AS (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM {{facts}}),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM facts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       sum(sales)::DECIMAL(24, 2) AS total_sales
FROM facts JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
