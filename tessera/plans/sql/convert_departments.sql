-- retail
-- The departments lines that convert, typed by the registry's declared types.
, typed AS (
    SELECT d.file_name AS source_file, d.line_no,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS department_id,
           f[2] AS department_name
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'departments' AND s.reason IS NULL
)
SELECT department_id, department_name, source_file FROM typed
