-- retail
SELECT dataset, file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS rows_written,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
FROM line_status GROUP BY dataset, file_name
