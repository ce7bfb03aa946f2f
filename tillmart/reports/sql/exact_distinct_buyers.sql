SELECT grouping(year, region, category)::INT AS level_code, year, region, category,
       count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM {{facts}}
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
