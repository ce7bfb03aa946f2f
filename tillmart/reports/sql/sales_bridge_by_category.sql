WITH yearly AS (
    SELECT product_id, category, year, sum(quantidade) AS units, sum(sales) AS sales FROM {{facts}} GROUP BY ALL
),
compared AS (
    SELECT coalesce(now.category, before.category) AS category, coalesce(now.year, before.year + 1) AS year,
           now.sales AS sold, before.sales AS sold_before,
           (now.units - before.units) * (before.sales::DOUBLE / nullif(before.units, 0)) AS by_volume
    FROM yearly now FULL JOIN yearly before ON before.product_id = now.product_id AND before.year + 1 = now.year
)
SELECT category, year, coalesce(sum(sold_before), 0)::DECIMAL(24, 2) AS prior_sales,
       sum(if(sold_before IS NULL, sold, 0))::DECIMAL(24, 2) AS added_sales,
       sum(if(sold IS NULL, sold_before, 0))::DECIMAL(24, 2) AS dropped_sales,
       coalesce(sum(by_volume), 0) AS volume_effect,
       coalesce(sum(sold - sold_before), 0)::DOUBLE - volume_effect AS price_effect,
       coalesce(sum(sold), 0)::DECIMAL(24, 2) AS total_sales
FROM compared
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY category, year
