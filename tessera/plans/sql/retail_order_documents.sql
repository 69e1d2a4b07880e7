-- retail
, typed AS (
    SELECT DISTINCT d.dataset, d.f FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no) WHERE s.reason IS NULL
),
items AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS order_item_id, TRY_CAST(f[2] AS BIGINT) AS order_id, TRY_CAST(f[3] AS BIGINT) AS product_id, TRY_CAST(f[4] AS BIGINT) AS quantity,
           TRY_CAST(f[5] AS DOUBLE) AS subtotal, TRY_CAST(f[6] AS DOUBLE) AS price FROM typed WHERE dataset = 'order_items'
),
items_once AS (SELECT DISTINCT * FROM items),
orders_once AS (
    SELECT DISTINCT TRY_CAST(f[1] AS BIGINT) AS order_id, TRY_CAST(f[2] AS TIMESTAMP) AS order_date, f[3] AS order_customer_id, f[4] AS order_status
    FROM typed WHERE dataset = 'orders'
),
product_names AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS product_id, max(TRY_CAST(f[2] AS BIGINT)) AS category_id, max(f[3]) AS product_name
    FROM typed WHERE dataset = 'products' GROUP BY 1
),
buyers AS (
    SELECT customer_id, min(customer) AS customer FROM (
        SELECT TRY_CAST(f[1] AS BIGINT) AS customer_id, {'customer_id': TRY_CAST(f[1] AS BIGINT), 'customer_fname': f[2], 'customer_lname': f[3],
               'customer_city': f[7], 'customer_state': f[8]} AS customer FROM typed WHERE dataset = 'customers')
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
baskets AS (
    SELECT order_id, list(item ORDER BY item.order_item_id NULLS FIRST, item.product_id NULLS FIRST, item.product_name NULLS FIRST,
                          item.quantity NULLS FIRST, item.subtotal NULLS FIRST) AS items
    FROM (SELECT i.order_id, {'order_item_id': i.order_item_id, 'product_id': i.product_id, 'product_name': p.product_name,
                              'quantity': i.quantity, 'subtotal': i.subtotal} AS item
          FROM items_once i LEFT JOIN product_names p USING (product_id))
    WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.order_date, o.order_status, b.customer, coalesce(k.items, []) AS items
FROM orders_once o LEFT JOIN buyers b ON b.customer_id::VARCHAR = o.order_customer_id LEFT JOIN baskets k ON k.order_id = o.order_id
WHERE o.order_id IS NOT NULL
