-- uses: parsed_lines
WITH files AS (
    SELECT file_name,
           bool_or(line_no = 1 AND l.line_text =
               'transactionID,step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,'
               || 'oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud,timestamp') AS header_ok,
           count(valid) AS n_lines,
           count(*) FILTER (NOT valid) AS n_invalid,
           min(line_no) FILTER (NOT valid) AS first_invalid
    FROM csv_lines l LEFT JOIN parsed_lines USING (file_name, line_no)
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'wrong_suffix'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN n_lines = 0 THEN 'empty'
            WHEN n_invalid > 0 THEN 'malformed'
            ELSE 'ok' END AS status,
       header_ok, n_lines, n_invalid, first_invalid
FROM files
