SELECT year AS ano, quarter AS trimestre, month AS mes, sum(sales)::DECIMAL(24, 2) AS total_vendas
FROM {{facts}}
GROUP BY ROLLUP (year, quarter, month)
