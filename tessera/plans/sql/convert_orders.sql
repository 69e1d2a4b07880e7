-- retail
-- The orders lines that convert, typed by the registry's declared types.
, typed AS (
    SELECT d.file_name AS source_file, d.line_no,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS order_date,
           f[3] AS order_customer_id,
           f[4] AS order_status
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'orders' AND s.reason IS NULL
)
SELECT order_id, order_date, order_customer_id, order_status, source_file FROM typed
