WITH facts AS {{facts}},
series AS (
    SELECT state, order_date, sum(sales) AS total
    FROM (SELECT state, order_date, sales FROM facts
          UNION ALL SELECT state, order_date, 0 FROM (SELECT DISTINCT state FROM facts), {{fact_days}})
    GROUP BY ALL
)
SELECT state, order_date AS sales_date, total::DECIMAL(24, 2) AS total_sales,
       avg(total) OVER (PARTITION BY state ORDER BY order_date ROWS 6 PRECEDING)::DOUBLE AS average_7,
       avg(total) OVER (PARTITION BY state ORDER BY order_date ROWS 27 PRECEDING)::DOUBLE AS average_28
FROM series
