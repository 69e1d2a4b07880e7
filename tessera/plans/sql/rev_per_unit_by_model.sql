SELECT Model_ID, avg(RevPerUnit) AS avg_rev_per_unit, min(RevPerUnit) AS min_rev_per_unit,
       max(RevPerUnit) AS max_rev_per_unit,
       CAST(sum(Revenue) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(sum(Units_Sold) FILTER (WHERE Revenue IS NOT NULL AND Units_Sold IS NOT NULL) AS DOUBLE), 0)
         AS weighted_rev_per_unit
FROM silver WHERE Model_ID IS NOT NULL GROUP BY Model_ID
