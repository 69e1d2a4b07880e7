-- retail
, typed AS (
    SELECT DISTINCT d.dataset, d.f FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no) WHERE s.reason IS NULL
),
items AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS order_item_id, TRY_CAST(f[2] AS BIGINT) AS order_id, TRY_CAST(f[3] AS BIGINT) AS product_id, TRY_CAST(f[4] AS BIGINT) AS quantity,
           TRY_CAST(f[5] AS DOUBLE) AS subtotal, TRY_CAST(f[6] AS DOUBLE) AS price FROM typed WHERE dataset = 'order_items'
),
items_once AS (SELECT DISTINCT * FROM items),
held AS (SELECT DISTINCT order_id, product_id FROM items_once WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       p.orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b
