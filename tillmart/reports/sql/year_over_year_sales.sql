WITH totals AS (SELECT category, month_start, sum(sales) AS total FROM {{facts}} GROUP BY ALL),
series AS (
    SELECT category, span.month_start,
           sum(if(totals.month_start = span.month_start, total, 0))::DECIMAL(24, 2) AS total_sales,
           sum(if(totals.month_start BETWEEN date_trunc('year', span.month_start) AND span.month_start, total, 0))
               ::DECIMAL(24, 2) AS ytd_sales
    FROM totals, {{fact_months}} span
    GROUP BY ALL
)
SELECT own.category, year(own.month_start)::INT AS year, month(own.month_start)::INT AS month,
       own.total_sales, own.ytd_sales, past.total_sales AS prior_sales, past.ytd_sales AS prior_ytd_sales,
       CASE WHEN past.total_sales > 0 THEN (own.total_sales - past.total_sales) / past.total_sales END AS growth
FROM series own
LEFT JOIN series past
    ON past.category IS NOT DISTINCT FROM own.category AND past.month_start = own.month_start - INTERVAL 1 YEAR
