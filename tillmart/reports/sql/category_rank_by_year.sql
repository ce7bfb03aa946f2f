WITH totals AS (SELECT year, category, sum(sales) AS total FROM {{facts}} GROUP BY ALL)
SELECT year AS ano, category AS categoria, total::DECIMAL(24, 2) AS total_vendas,
       (SELECT 1 + count(*) FROM totals other WHERE other.year = own.year AND other.total > own.total)::INT
           AS rank_categoria_ano
FROM totals own
ORDER BY 1, 4
