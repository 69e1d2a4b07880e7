-- retail
, names AS (SELECT dataset FROM retail_registry UNION SELECT dataset FROM retail_part_files),
counts AS (
    SELECT dataset, count(*) FILTER (WHERE reason IS NULL) AS rows_written,
           count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
    FROM line_status GROUP BY dataset
)
SELECT n.dataset,
       CASE WHEN n.dataset NOT IN (SELECT dataset FROM reg) THEN 'unknown_dataset'
            WHEN n.dataset NOT IN (SELECT dataset FROM data_lines) THEN 'no_part_files'
            ELSE 'converted' END AS status,
       c.rows_written, c.rows_rejected
FROM names n LEFT JOIN counts c USING (dataset)
