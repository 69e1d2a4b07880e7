, medians AS (
    SELECT Model_ID, quantile_disc(RevPerUnit, 0.5) AS usual
    FROM silver WHERE Model_ID IS NOT NULL AND RevPerUnit IS NOT NULL GROUP BY Model_ID
)
SELECT s.source_file, s.line_no, s.Model_ID, s.Revenue, s.Units_Sold, s.RevPerUnit, m.usual
FROM silver s JOIN medians m ON m.Model_ID = s.Model_ID
WHERE m.usual > 0 AND (s.RevPerUnit < m.usual / 2 OR s.RevPerUnit > m.usual * 2)
