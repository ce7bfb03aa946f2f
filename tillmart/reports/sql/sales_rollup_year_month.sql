SELECT year AS ano, month AS mes, sum(sales)::DECIMAL(24, 2) AS total_vendas
FROM {{facts}}
GROUP BY ROLLUP (year, month)
ORDER BY ano NULLS LAST, mes NULLS LAST
