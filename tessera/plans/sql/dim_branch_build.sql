, members AS (
    SELECT Branch_ID, BranchName FROM (
        SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
        FROM silver WHERE Branch_ID IS NOT NULL) WHERE rn = 1
)
SELECT Branch_ID, BranchName, row_number() OVER (ORDER BY Branch_ID) AS dim_branch_key FROM members
