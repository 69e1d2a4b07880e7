, per AS (
    SELECT Branch_ID, "Year", CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue
    FROM silver WHERE Branch_ID IS NOT NULL AND "Year" IS NOT NULL GROUP BY Branch_ID, "Year"
)
SELECT c.Branch_ID, c."Year", c.revenue, p.revenue AS prev_revenue,
       CAST(c.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth
FROM per c LEFT JOIN per p ON p.Branch_ID = c.Branch_ID AND p."Year" = c."Year" - 1
