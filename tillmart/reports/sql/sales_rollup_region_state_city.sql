WITH facts AS {{facts}},
places AS (
    SELECT 3 AS nivel, region, state, city, sum(sales) AS total,
           rank() OVER (PARTITION BY region, state ORDER BY total DESC) AS place
    FROM facts GROUP BY region, state, city
    UNION ALL
    SELECT 2, region, state, NULL, sum(sales), rank() OVER (PARTITION BY region ORDER BY sum(sales) DESC)
    FROM facts GROUP BY region, state
    UNION ALL
    SELECT 1, region, NULL, NULL, sum(sales), rank() OVER (ORDER BY sum(sales) DESC) FROM facts GROUP BY region
    UNION ALL
    SELECT 0, NULL, NULL, NULL, sum(sales), 1 FROM facts
)
SELECT nivel, region AS regiao, state AS estado, city AS cidade, total::DECIMAL(24, 2) AS total_vendas,
       place::INT AS posicao
FROM places
