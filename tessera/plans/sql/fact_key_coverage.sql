SELECT 'model' AS dimension, count(*) AS fact_rows, count(*) FILTER (WHERE dim_model_key IS NULL) AS null_keys,
       CAST(coalesce(sum(Revenue) FILTER (WHERE dim_model_key IS NULL), 0) AS BIGINT) AS null_revenue FROM fact
UNION ALL SELECT 'branch', count(*), count(*) FILTER (WHERE dim_branch_key IS NULL),
       CAST(coalesce(sum(Revenue) FILTER (WHERE dim_branch_key IS NULL), 0) AS BIGINT) FROM fact
UNION ALL SELECT 'dealer', count(*), count(*) FILTER (WHERE dim_dealer_key IS NULL),
       CAST(coalesce(sum(Revenue) FILTER (WHERE dim_dealer_key IS NULL), 0) AS BIGINT) FROM fact
UNION ALL SELECT 'date', count(*), count(*) FILTER (WHERE dim_date_key IS NULL),
       CAST(coalesce(sum(Revenue) FILTER (WHERE dim_date_key IS NULL), 0) AS BIGINT) FROM fact
