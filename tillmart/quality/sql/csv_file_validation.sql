WITH lines AS (
    SELECT file_name, line_no, is_record,
           len(list_distinct(header)) = len(header) AND list_has_all(header, ['Order Date', 'Ship Date'])
           AND list_has_all(['Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID',
                             'Customer Name', 'Segment', 'Country', 'City', 'State', 'Postal Code', 'Region',
                             'Product ID', 'Category', 'Sub-Category', 'Product Name', 'Sales'], header) AS header_ok,
           CASE WHEN NOT is_record THEN NULL
                WHEN len(fields) > len(header) THEN 1
                WHEN row_id_text IS NOT NULL AND row_id IS NULL THEN 2
                WHEN sales_text IS NOT NULL AND sales IS NULL THEN 3 END AS fault
    FROM {{csv_numbers}}
)
SELECT file_name,
       if(bool_and(header_ok), coalesce(['surplus_fields', 'bad_row_id', 'bad_sales'][min(fault)], 'accepted'),
          'bad_header') AS status,
       count(*) FILTER (is_record) AS record_count,
       if(bool_and(header_ok), count(fault), NULL) AS bad_records,
       min(line_no) FILTER (header_ok AND fault IS NOT NULL) AS first_bad_line
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN lines USING (file_name)
GROUP BY file_name
