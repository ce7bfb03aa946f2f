WITH totals AS (SELECT year, month, month_start, sum(sales)::DECIMAL(24, 2) AS total FROM {{facts}} GROUP BY ALL)
SELECT own.year AS ano, own.month AS mes, own.total AS total_vendas, earlier.total AS vendas_mes_anterior,
       (own.total - earlier.total)::DECIMAL(24, 2) AS diferenca_vs_mes_anterior
FROM totals own ASOF LEFT JOIN totals earlier ON own.month_start > earlier.month_start
ORDER BY own.month_start
