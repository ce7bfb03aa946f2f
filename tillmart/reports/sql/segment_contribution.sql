WITH facts AS {{facts}},
totals AS (
    SELECT false AS all_categories, category, segment, sum(sales) AS total FROM facts GROUP BY category, segment
    UNION ALL
    SELECT true, NULL, segment, sum(sales) FROM facts GROUP BY segment
)
SELECT all_categories, category AS categoria, segment AS segmento, total::DECIMAL(24, 2) AS total_vendas,
       total / nullif(sum(total) OVER (PARTITION BY all_categories, category), 0) AS participacao
FROM totals
