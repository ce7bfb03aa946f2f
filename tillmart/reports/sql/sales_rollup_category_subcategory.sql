WITH levels AS (
    SELECT (2 - grouping(category) - grouping(sub_category))::INT AS nivel, category, sub_category, sum(sales) AS total
    FROM {{facts}}
    GROUP BY ROLLUP (category, sub_category)
)
SELECT own.nivel, own.category AS categoria, own.sub_category AS subcategoria,
       own.total::DECIMAL(24, 2) AS total_vendas, own.total / nullif(parent.total, 0) AS participacao
FROM levels own
LEFT JOIN levels parent
    ON parent.nivel = own.nivel - 1 AND (parent.nivel = 0 OR parent.category IS NOT DISTINCT FROM own.category)
