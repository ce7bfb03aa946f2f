SELECT * EXCLUDE (load_date), min(load_date) AS first_load, count(*) AS copy_count FROM {{cleansed_rows}} GROUP BY ALL
