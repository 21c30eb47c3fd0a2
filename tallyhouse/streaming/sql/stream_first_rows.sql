-- uses: export_fields, publishable_lines
SELECT *
FROM publishable_lines
SEMI JOIN (SELECT file_name, line_no FROM export_fields
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 35)
USING (file_name, line_no)
