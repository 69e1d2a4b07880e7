-- retail
, orders_rows AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(d.f[1], '-?[0-9]+') THEN TRY_CAST(d.f[1] AS BIGINT) END AS order_id,
           d.f[2] AS order_date, d.f[3] AS order_customer_id, d.f[4] AS order_status
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'orders' AND s.reason IS NULL
),
item_rows AS (
    SELECT DISTINCT d.f[1] AS order_item_id,
           CASE WHEN regexp_full_match(d.f[2], '-?[0-9]+') THEN TRY_CAST(d.f[2] AS BIGINT) END AS order_item_order_id,
           d.f[3] AS order_item_product_id,
           CASE WHEN regexp_full_match(d.f[4], '-?[0-9]+') THEN TRY_CAST(d.f[4] AS BIGINT) END AS order_item_quantity,
           TRY_CAST(d.f[5] AS DOUBLE) AS order_item_subtotal, d.f[6] AS order_item_product_price
    FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no)
    WHERE d.dataset = 'order_items' AND s.reason IS NULL
),
per_item AS (
    SELECT order_item_order_id AS order_id, count(*) AS items, sum(order_item_quantity) AS quantity,
           sum(order_item_subtotal) AS total
    FROM item_rows WHERE order_item_order_id IS NOT NULL GROUP BY order_item_order_id
)
SELECT o.order_id, max(o.order_status) AS order_status, CAST(coalesce(max(p.items), 0) AS BIGINT) AS items,
       CAST(coalesce(max(p.quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(max(p.total), 0) AS DOUBLE) AS total
FROM orders_rows o LEFT JOIN per_item p ON p.order_id = o.order_id
WHERE o.order_id IS NOT NULL GROUP BY o.order_id
