-- The recurrence in closed form: each month counts 0.2, the first 1, times 0.8 for every later one.
WITH months AS (
    SELECT product_id, sum(quantidade) AS units,
           coalesce(date_diff('month', lag(month_start) OVER in_time, month_start), 1) AS gap,
           if(row_number() OVER in_time = 1, 1, 0.2)
               * pow(0.8, count(*) OVER (PARTITION BY product_id) - row_number() OVER in_time) AS weight
    FROM {{facts}}
    WHERE quantidade > 0
    GROUP BY product_id, month_start
    WINDOW in_time AS (PARTITION BY product_id ORDER BY month_start)
)
SELECT product_id, count(*)::INT AS demand_months, sum(weight * units) AS smoothed_size,
       sum(weight * gap) AS smoothed_interval, smoothed_size / smoothed_interval AS forecast_units
FROM months
GROUP BY product_id
