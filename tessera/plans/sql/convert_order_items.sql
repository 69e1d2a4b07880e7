-- retail
-- The order_items lines that convert, typed by the registry's declared types.
, typed AS (
    SELECT d.file_name AS source_file, d.line_no,
           CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_item_id,
           CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS order_item_order_id,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS order_item_product_id,
           CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS order_item_quantity,
           CASE WHEN regexp_full_match(f[5], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS order_item_subtotal,
           CASE WHEN regexp_full_match(f[6], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS order_item_product_price
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'order_items' AND s.reason IS NULL
)
SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity, order_item_subtotal, order_item_product_price, source_file FROM typed
