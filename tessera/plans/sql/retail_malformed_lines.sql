-- retail
SELECT dataset, file_name, CAST(line_no AS INTEGER) AS line_no, reason, line FROM line_status WHERE reason IS NOT NULL
