SELECT * EXCLUDE (id_cliente) FROM cliente
