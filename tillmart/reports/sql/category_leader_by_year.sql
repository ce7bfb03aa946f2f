SELECT ano, categoria, total_vendas FROM {{category_rank_by_year}} WHERE rank_categoria_ano = 1
