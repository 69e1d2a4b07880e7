, keys AS (
    SELECT 'model' AS dimension, count(DISTINCT Model_ID) AS n FROM silver
    UNION ALL SELECT 'branch', count(DISTINCT Branch_ID) FROM silver
    UNION ALL SELECT 'dealer', count(DISTINCT Dealer_ID) FROM silver
    UNION ALL SELECT 'date', count(DISTINCT Date_ID) FROM silver
)
SELECT dimension, n AS one_load, n AS two_loads, n AS shared FROM keys
