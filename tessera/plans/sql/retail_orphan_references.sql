-- retail
, ok AS (
    SELECT d.dataset, d.f FROM data_lines d JOIN line_status s USING (dataset, file_name, line_no) WHERE s.reason IS NULL
),
ids AS (
    SELECT dataset, CAST(TRY_CAST(f[1] AS BIGINT) AS VARCHAR) AS id FROM ok
    WHERE dataset IN ('departments', 'customers', 'orders', 'products') AND f[1] IS NOT NULL
),
refs AS (
    SELECT 'categories.category_department_id' AS relation, CAST(TRY_CAST(f[2] AS BIGINT) AS VARCHAR) AS value, 'departments' AS target FROM ok WHERE dataset = 'categories' AND f[2] IS NOT NULL
    UNION ALL SELECT 'orders.order_customer_id', f[3], 'customers' FROM ok WHERE dataset = 'orders' AND f[3] IS NOT NULL
    UNION ALL SELECT 'order_items.order_item_order_id', CAST(TRY_CAST(f[2] AS BIGINT) AS VARCHAR), 'orders' FROM ok WHERE dataset = 'order_items' AND f[2] IS NOT NULL
    UNION ALL SELECT 'order_items.order_item_product_id', CAST(TRY_CAST(f[3] AS BIGINT) AS VARCHAR), 'products' FROM ok WHERE dataset = 'order_items' AND f[3] IS NOT NULL
)
SELECT relation, value, count(*) AS row_count FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.dataset = r.target AND i.id = r.value)
GROUP BY relation, value
