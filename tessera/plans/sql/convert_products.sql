-- retail
-- The products lines that convert, typed by the registry's declared types.
, typed AS (
    SELECT d.file_name AS source_file, d.line_no,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS product_categroy_id,
           f[3] AS product_name,
           f[4] AS product_description,
           CASE WHEN regexp_full_match(f[5], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS product_price,
           f[6] AS product_image
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'products' AND s.reason IS NULL
)
SELECT product_id, product_categroy_id, product_name, product_description, product_price, product_image, source_file FROM typed
