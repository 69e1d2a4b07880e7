SELECT 'staging' AS layer, count(*) AS row_count, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE Revenue IS NULL) AS null_revenue FROM staged
UNION ALL SELECT 'silver', count(*), CAST(coalesce(sum(Revenue), 0) AS BIGINT), count(*) FILTER (WHERE Revenue IS NULL) FROM silver
UNION ALL SELECT 'factsales', count(*), CAST(coalesce(sum(Revenue), 0) AS BIGINT), count(*) FILTER (WHERE Revenue IS NULL) FROM silver
