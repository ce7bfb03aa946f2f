SELECT regiao, segmento, total_vendas FROM {{sales_cube_with_levels}} ORDER BY regiao NULLS LAST, segmento NULLS LAST
