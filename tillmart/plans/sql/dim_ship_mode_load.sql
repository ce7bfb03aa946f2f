SELECT trim(ship_mode, ' ') AS ship_mode FROM pedido WHERE regexp_matches(ship_mode, '[^ ]') GROUP BY 1
