, per_line AS (
    SELECT source_file, line_no, count(*) AS copies, max(file_time) AS file_time FROM car_sales_feed GROUP BY source_file, line_no
),
per_file AS (
    SELECT source_file, max(file_time) AS file_time, max(copies) AS times_landed, count(*) AS distinct_lines
    FROM per_line GROUP BY source_file
)
SELECT p.source_file, p.file_time, p.times_landed, p.distinct_lines,
       (SELECT count(*) FROM staged s WHERE s.source_file = p.source_file) AS staged_lines,
       p.distinct_lines - (SELECT count(*) FROM staged s WHERE s.source_file = p.source_file) AS rejected_lines
FROM per_file p
