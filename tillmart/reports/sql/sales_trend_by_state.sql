WITH facts AS {{facts}},
series AS (
    SELECT state, category, date_diff('month', (SELECT min(month_start) FROM facts), month_start) AS t, sum(sales) AS y
    FROM (SELECT state, category, month_start, sales FROM facts
          UNION ALL
          SELECT state, category, month_start, 0 FROM (SELECT DISTINCT state, category FROM facts), {{fact_months}})
    GROUP BY state, category, month_start
),
sums AS (
    SELECT state, category, count(*) AS n, avg(t) AS mean_t, avg(y) AS mean_y, min(y) < max(y) AS varies,
           covar_pop(y, t) AS together, var_pop(t) AS spread_t, var_pop(y) AS spread_y
    FROM series GROUP BY ALL
)
SELECT state, category, n::INT AS month_count, mean_y - mean_t * together / nullif(spread_t, 0) AS intercept,
       together / nullif(spread_t, 0) AS slope,
       CASE WHEN varies THEN together * together / (spread_t * spread_y) END AS r_squared
FROM sums
