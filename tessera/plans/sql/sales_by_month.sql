SELECT "Year", "Month", CAST(sum(Revenue) AS BIGINT) AS revenue, CAST(sum(Units_Sold) AS BIGINT) AS units,
       count(*) AS sales, count(DISTINCT Dealer_ID) AS dealers, count(DISTINCT Model_ID) AS models
FROM silver WHERE "Year" IS NOT NULL AND "Month" IS NOT NULL GROUP BY "Year", "Month"
