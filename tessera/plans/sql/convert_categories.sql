-- retail
-- The categories lines that convert, typed by the registry's declared types.
, typed AS (
    SELECT d.file_name AS source_file, d.line_no,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS category_id,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS category_department_id,
           f[3] AS category_name
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'categories' AND s.reason IS NULL
)
SELECT category_id, category_department_id, category_name, source_file FROM typed
