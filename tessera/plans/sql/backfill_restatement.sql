, bounds AS (
    SELECT max(last_load) AS b, (SELECT max(last_load) FROM load_marks WHERE last_load < (SELECT max(last_load) FROM load_marks)) AS a,
           (SELECT max(set_at) FROM load_marks WHERE last_load = (SELECT max(last_load) FROM load_marks)) AS t
    FROM load_marks
),
before AS (
    SELECT s.* FROM silver s, bounds WHERE s.Date_ID <= b AND s.file_time <= t
),
after AS (
    SELECT s.* FROM before s, bounds WHERE a IS NOT NULL AND s.Date_ID <= a
    UNION ALL
    (SELECT s.* FROM silver s, bounds WHERE s.Date_ID <= b AND (a IS NULL OR s.Date_ID > a)
     QUALIFY row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID
                                ORDER BY file_time DESC, source_file DESC, line_no DESC) = 1)
),
figures AS (
    SELECT Date_ID, Branch_ID,
           coalesce(sum(Revenue) FILTER (v = 0), 0)::BIGINT AS revenue_before, coalesce(sum(Revenue) FILTER (v = 1), 0)::BIGINT AS revenue_after,
           coalesce(sum(Units_Sold) FILTER (v = 0), 0)::BIGINT AS units_before, coalesce(sum(Units_Sold) FILTER (v = 1), 0)::BIGINT AS units_after,
           count(*) FILTER (v = 0) AS sales_before, count(*) FILTER (v = 1) AS sales_after
    FROM (SELECT *, 0 AS v FROM before UNION ALL SELECT *, 1 FROM after) GROUP BY Date_ID, Branch_ID
)
SELECT * FROM figures
WHERE revenue_before <> revenue_after OR units_before <> units_after OR sales_before <> sales_after
