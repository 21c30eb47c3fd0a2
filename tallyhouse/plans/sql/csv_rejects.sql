-- uses: parsed_lines
SELECT file_name, line_no, if(n_fields = 13, 'bad_value', 'field_count') AS reason,
       bad_field, n_fields, line_text
FROM parsed_lines
WHERE accepted AND NOT valid
