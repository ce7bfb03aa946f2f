WITH facts AS {{facts}},
months AS (SELECT (SELECT max(month_start) FROM facts) + to_months(ahead::INT) AS shown, ahead FROM range(-11, 13) t(ahead))
SELECT category, year(shown)::INT AS year, month(shown)::INT AS month, if(ahead > 0, 'future', 'test') AS phase,
       (sum(if(month_start = shown, sales, 0)) FILTER (ahead <= 0))::DECIMAL(24, 2) AS actual_sales
FROM facts, months
GROUP BY ALL
