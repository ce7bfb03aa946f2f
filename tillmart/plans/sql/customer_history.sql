WITH states AS (
    SELECT *, [customer_name, segment, country, city, state, postal_code, region] AS described
    FROM (SELECT * EXCLUDE (id_cliente), NULL::DATE AS load_date FROM cliente UNION ALL FROM {{customers_per_load}})
),
opening AS (
    SELECT * FROM states
    QUALIFY described IS DISTINCT FROM lag(described) OVER (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, * EXCLUDE (customer_id, load_date, described),
       load_date AS valid_from, lead(load_date) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM opening
WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_date NULLS FIRST)
