, per AS (
    SELECT model_category, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue,
           CAST(coalesce(sum(Units_Sold), 0) AS BIGINT) AS units
    FROM silver GROUP BY model_category
)
SELECT model_category, revenue, units,
       CAST(revenue AS DOUBLE) / NULLIF(CAST((SELECT sum(revenue) FROM per) AS DOUBLE), 0) AS revenue_share
FROM per
