SELECT Model_ID, min(model_category) AS model_category,
       row_number() OVER (ORDER BY Model_ID) AS dim_model_key
FROM silver WHERE Model_ID IS NOT NULL GROUP BY Model_ID
