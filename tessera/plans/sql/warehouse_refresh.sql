, batch AS (SELECT s.* FROM silver s, mark WHERE mark.m IS NULL OR s.Date_ID > mark.m)
SELECT 'staging' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'rejects', count(*) FROM checked WHERE bad_Revenue OR bad_Units_Sold OR bad_Day OR bad_Month OR bad_Year
UNION ALL SELECT 'bronze', count(*) FROM batch
UNION ALL SELECT 'silver', count(*) FROM batch
UNION ALL SELECT 'dim_model', count(DISTINCT Model_ID) FROM batch
UNION ALL SELECT 'dim_branch', count(DISTINCT Branch_ID) FROM batch
UNION ALL SELECT 'dim_dealer', count(DISTINCT Dealer_ID) FROM batch
UNION ALL SELECT 'dim_date', count(DISTINCT Date_ID) FROM batch
UNION ALL SELECT 'factsales', count(*) FROM batch
