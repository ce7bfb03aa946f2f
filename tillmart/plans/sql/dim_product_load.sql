SELECT * EXCLUDE (id_produto) FROM produto
