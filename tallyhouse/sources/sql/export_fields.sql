-- Every data line of every export file, split into its unquoted fields.
SELECT file_name, line_no, line_text,
       ends_with(file_name, '.csv') AS accepted,
       [CASE WHEN regexp_full_match(field, '(?s)".*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM csv_lines
WHERE line_no <> 1 AND line_text <> ''
