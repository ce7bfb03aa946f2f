SELECT DISTINCT * EXCLUDE (load_date) FROM sales_raw
