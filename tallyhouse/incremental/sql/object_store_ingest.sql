-- uses: parsed_lines
WITH files AS (
    SELECT DISTINCT file_name, ends_with(file_name, '.csv') AS landed FROM csv_lines
)
SELECT file_name,
       if(landed, 'landed', 'refused') AS status,
       if(landed, count(*) FILTER (valid), NULL) AS n_rows,
       if(landed, count(*) FILTER (NOT valid), NULL) AS n_rejected,
       if(landed, coalesce(sum(amount) FILTER (valid), 0), NULL) AS total_amount,
       min("timestamp") FILTER (valid AND landed) AS first_time,
       max("timestamp") FILTER (valid AND landed) AS last_time
FROM files LEFT JOIN parsed_lines USING (file_name)
GROUP BY file_name, landed
