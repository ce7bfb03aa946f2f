SELECT customer_id, max(COLUMNS('^(customer_name|segment|country|city|state|postal_code|region)$')) AS '\1', load_date
FROM {{cleansed_rows}} WHERE customer_id IS NOT NULL GROUP BY customer_id, load_date
