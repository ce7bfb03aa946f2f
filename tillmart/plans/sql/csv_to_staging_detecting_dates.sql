WITH records AS (
    SELECT file_name, sales,
           regexp_extract(present[list_position(header, 'Order Date')], '^ *(\d{1,2}/\d{1,2}/\d{4}) *$', 1) AS written,
           if(verdict = 'day_first', try_strptime(written, '%d/%m/%Y'), try_strptime(written, '%m/%d/%Y'))::DATE AS day
    FROM {{csv_numbers}} JOIN {{csv_file_validation}} USING (file_name) JOIN {{csv_date_order_audit}} USING (file_name)
    WHERE is_record AND status = 'accepted'
)
SELECT file_name, count(*) AS row_count, count(day) AS dated_rows, min(day) AS first_order_date,
       max(day) AS last_order_date, coalesce(sum(sales), 0)::DECIMAL(24, 2) AS total_sales
FROM records
GROUP BY file_name
