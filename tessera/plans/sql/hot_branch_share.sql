SELECT Branch_ID, count(*) AS sales,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM silver) AS row_share,
       CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue
FROM silver GROUP BY Branch_ID
