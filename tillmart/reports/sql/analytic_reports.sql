SELECT report, ano, mes, regiao, segmento, categoria, total_vendas,
       coalesce(rank_categoria_ano, dense_rank_categoria_segmento) AS posicao,
       vendas_mes_anterior, diferenca_vs_mes_anterior
FROM (
    SELECT 'rollup' AS report, * FROM {{sales_rollup_year_month}}
    UNION ALL BY NAME SELECT 'cube' AS report, * FROM {{sales_cube_region_segment}}
    UNION ALL BY NAME SELECT 'rank' AS report, * FROM {{category_rank_by_year}}
    UNION ALL BY NAME SELECT 'dense_rank' AS report, * FROM {{category_dense_rank_by_segment}}
    UNION ALL BY NAME SELECT 'lag' AS report, * FROM {{monthly_sales_change}}
)
