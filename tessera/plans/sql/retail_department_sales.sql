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
order_dates AS (SELECT order_id, max(order_date) AS order_date FROM orders_once GROUP BY order_id),
category_names AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS category_id, max(TRY_CAST(f[2] AS BIGINT)) AS department_id, max(f[3]) AS category_name
    FROM typed WHERE dataset = 'categories' GROUP BY 1
),
department_names AS (SELECT TRY_CAST(f[1] AS BIGINT) AS department_id, max(f[2]) AS department_name FROM typed WHERE dataset = 'departments' GROUP BY 1)
SELECT year(o.order_date)::INTEGER AS order_year, month(o.order_date)::INTEGER AS order_month, c.department_id, max(d.department_name) AS department_name,
       p.category_id, max(c.category_name) AS category_name, count(*) AS items,
       coalesce(sum(i.quantity), 0)::BIGINT AS quantity, coalesce(sum(i.subtotal), 0.0) AS amount
FROM items_once i LEFT JOIN order_dates o USING (order_id) LEFT JOIN product_names p USING (product_id)
LEFT JOIN category_names c ON c.category_id = p.category_id LEFT JOIN department_names d ON d.department_id = c.department_id
GROUP BY ALL
