WITH totals AS (SELECT segment, category, sum(sales) AS total FROM {{facts}} GROUP BY ALL)
SELECT segment AS segmento, category AS categoria, total::DECIMAL(24, 2) AS total_vendas,
       (SELECT 1 + count(DISTINCT other.total) FROM totals other
        WHERE other.segment IS NOT DISTINCT FROM own.segment AND other.total > own.total)::INT
           AS dense_rank_categoria_segmento
FROM totals own
ORDER BY 1 NULLS LAST, 4, 2 NULLS LAST
