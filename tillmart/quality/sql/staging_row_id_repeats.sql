SELECT row_id, count(*) AS row_count, count(DISTINCT row(*COLUMNS(* EXCLUDE (load_date)))) AS variant_count,
       count(DISTINCT load_date) AS load_count, min(load_date) AS first_load, max(load_date) AS last_load
FROM sales_raw
WHERE row_id IS NOT NULL
GROUP BY row_id
HAVING count(*) > 1
