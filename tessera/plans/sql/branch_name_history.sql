, daily AS (
    SELECT Branch_ID, Date_ID, max(trim(BranchName, ' ')) AS BranchName
    FROM silver WHERE Branch_ID IS NOT NULL AND trim(BranchName, ' ') <> '' GROUP BY Branch_ID, Date_ID
),
versions AS (
    SELECT * FROM daily
    QUALIFY lag(BranchName) OVER (PARTITION BY Branch_ID ORDER BY Date_ID) IS DISTINCT FROM BranchName
)
SELECT Branch_ID, BranchName, Date_ID AS valid_from,
       lead(Date_ID) OVER (PARTITION BY Branch_ID ORDER BY Date_ID) AS valid_until
FROM versions
