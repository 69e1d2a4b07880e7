-- retail
-- The customers lines that convert, typed by the registry's declared types.
, typed AS (
    SELECT d.file_name AS source_file, d.line_no,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS customer_id,
           f[2] AS customer_fname,
           f[3] AS customer_lname,
           f[4] AS customer_email,
           f[5] AS customer_password,
           f[6] AS customer_street,
           f[7] AS customer_city,
           f[8] AS customer_state,
           CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS customer_zipcode
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'customers' AND s.reason IS NULL
)
SELECT customer_id, customer_fname, customer_lname, customer_email, customer_password, customer_street, customer_city, customer_state, customer_zipcode, source_file FROM typed
