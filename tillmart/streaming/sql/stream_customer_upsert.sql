SELECT *
FROM (SELECT * EXCLUDE (id_cliente), NULL::DATE AS last_load FROM cliente UNION ALL FROM {{customers_per_load}})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_load DESC NULLS LAST) = 1
