SELECT * FROM {{category_dense_rank_by_segment}} WHERE dense_rank_categoria_segmento <= 3
