-- retail
SELECT dataset, regexp_replace(line, '\r$', '') AS line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM retail_part_files WHERE starts_with(file_name, 'part-')
GROUP BY dataset, regexp_replace(line, '\r$', '') HAVING count(*) > 1
