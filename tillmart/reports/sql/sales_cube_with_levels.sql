SELECT region AS regiao, segment AS segmento, grouping(region, segment)::INT AS level_code,
       sum(sales)::DECIMAL(24, 2) AS total_vendas
FROM {{facts}}
GROUP BY CUBE (region, segment)
