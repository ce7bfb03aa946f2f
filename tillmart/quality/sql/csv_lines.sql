-- Every non-empty export line as a list of fields, beside its file's header.
WITH split AS (
    SELECT file_name, line_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_lines WHERE line_text <> ''
)
SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_record,
       [if(field IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN', '<NA>', '#N/A', '#NA', '#N/A N/A',
                     '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
        FOR field IN fields] AS present
FROM split
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
