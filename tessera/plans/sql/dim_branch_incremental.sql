, first_members AS (
    SELECT Branch_ID, BranchName FROM (
        SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
        FROM initial_rows WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
second_members AS (
    SELECT Branch_ID, BranchName FROM (
        SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
        FROM increment_rows WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
first_keys AS (
    SELECT Branch_ID, row_number() OVER (ORDER BY Branch_ID) AS k FROM first_members
),
new_keys AS (
    SELECT Branch_ID, (SELECT count(*) FROM first_members) + row_number() OVER (ORDER BY Branch_ID) AS k
    FROM second_members WHERE Branch_ID NOT IN (SELECT Branch_ID FROM first_members)
),
all_keys AS (SELECT * FROM first_keys UNION ALL SELECT * FROM new_keys)
SELECT a.Branch_ID,
       CASE WHEN s.Branch_ID IS NOT NULL THEN s.BranchName ELSE f.BranchName END AS BranchName,
       a.k AS dim_branch_key
FROM all_keys a
LEFT JOIN second_members s ON s.Branch_ID = a.Branch_ID
LEFT JOIN first_members f ON f.Branch_ID = a.Branch_ID
