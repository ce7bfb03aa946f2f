WITH facts AS {{facts}},
series AS (
    SELECT category, order_date, sum(sales) AS total, avg(sum(sales)) OVER (PARTITION BY category) AS usual
    FROM (SELECT category, order_date, sales FROM facts
          UNION ALL SELECT category, order_date, 0 FROM (SELECT DISTINCT category FROM facts), {{fact_days}})
    GROUP BY category, order_date
),
slots AS (
    SELECT *, 'month' AS grain, month(order_date) AS slot FROM series
    UNION ALL SELECT *, 'day_of_week', isodow(order_date) FROM series
    UNION ALL SELECT *, 'is_weekend', (isodow(order_date) >= 6)::INT FROM series
)
SELECT category, grain, slot::INT AS slot, count(*) AS day_count, sum(total)::DECIMAL(24, 2) AS total_sales,
       avg(total) / nullif(min(usual), 0) AS seasonal_index
FROM slots
GROUP BY ALL
