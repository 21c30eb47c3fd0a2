-- uses: publishable_lines
SELECT * EXCLUDE (file_name, line_no) FROM publishable_lines
