WITH cells AS (
    SELECT *, column_name NOT IN ('row_id', 'order_date', 'ship_date', 'sales') AS is_text
    FROM (SELECT load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR FROM sales_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
)
SELECT load_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS blank_count,
       if(is_text, count(*) FILTER (regexp_matches(value, '[^ ]') AND (value LIKE ' %' OR value LIKE '% ')), NULL)
           AS padded_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM cells
GROUP BY load_date, column_name, is_text
