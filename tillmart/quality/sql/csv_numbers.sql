-- Every export line with its row id and amount as written and as read.
SELECT *, trim(present[list_position(header, 'Row ID')], ' ') AS row_id_text,
       trim(present[list_position(header, 'Sales')], ' ') AS sales_text,
       if(regexp_full_match(row_id_text, '[+-]?\d+'), try_cast(row_id_text AS BIGINT), NULL) AS row_id,
       if(regexp_full_match(sales_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
          try_cast(round(try_cast(sales_text AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)), NULL) AS sales
FROM {{csv_lines}}
