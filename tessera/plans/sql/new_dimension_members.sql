, keyed AS (
    SELECT 'model' AS dimension, Model_ID AS business_key, min(Date_ID) AS first_date FROM silver WHERE Model_ID IS NOT NULL GROUP BY Model_ID
    UNION ALL SELECT 'branch', Branch_ID, min(Date_ID) FROM silver WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
    UNION ALL SELECT 'dealer', Dealer_ID, min(Date_ID) FROM silver WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
    UNION ALL SELECT 'date', Date_ID, min(Date_ID) FROM silver GROUP BY Date_ID
),
split AS (
    SELECT k.*, (mark.m IS NOT NULL AND k.first_date > mark.m) AS is_new FROM keyed k, mark
)
SELECT dimension, business_key,
       count(*) FILTER (WHERE NOT is_new) OVER (PARTITION BY dimension)
         + row_number() OVER (PARTITION BY dimension, is_new ORDER BY business_key) AS new_key
FROM split QUALIFY is_new
