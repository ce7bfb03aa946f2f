WITH dates AS (
    SELECT file_name, is_record,
           trim(present[list_position(header, unnest(['Order Date', 'Ship Date']))], ' ') AS written
    FROM {{csv_lines}}
    WHERE list_sort([name FOR name IN header IF name IN ('Order Date', 'Ship Date')]) = ['Order Date', 'Ship Date']
),
readings AS (
    SELECT *, regexp_full_match(written, '\d{1,2}/\d{1,2}/\d{4}') AND NOT ends_with(written, '0000') AS shaped,
           shaped AND try_strptime(written, '%m/%d/%Y') IS NOT NULL AS by_month,
           shaped AND try_strptime(written, '%d/%m/%Y') IS NOT NULL AS by_day
    FROM dates
)
SELECT file_name, count(*) FILTER (by_month AND NOT by_day) AS month_first_only,
       count(*) FILTER (by_day AND NOT by_month) AS day_first_only,
       count(*) FILTER (by_month AND by_day) AS either_way,
       count(written) FILTER (is_record AND NOT by_month AND NOT by_day) AS unreadable,
       ['day_first', 'unclear', 'month_first'][2 + sign(month_first_only - day_first_only)] AS verdict
FROM readings
GROUP BY file_name
