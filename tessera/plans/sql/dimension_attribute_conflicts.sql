, branch_chosen AS (
    SELECT Branch_ID, BranchName FROM (
        SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
        FROM silver WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
dealer_chosen AS (
    SELECT Dealer_ID, Dealer_name FROM (
        SELECT Dealer_ID, Dealer_name, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, Dealer_name DESC NULLS LAST) AS rn
        FROM silver WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
)
SELECT 'branch' AS dimension, c.Branch_ID AS business_key, n.names, c.BranchName AS chosen
FROM (SELECT Branch_ID, count(DISTINCT BranchName) AS names FROM silver
      WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL GROUP BY Branch_ID HAVING count(DISTINCT BranchName) > 1) n
JOIN branch_chosen c ON c.Branch_ID = n.Branch_ID
UNION ALL
SELECT 'dealer', c.Dealer_ID, n.names, c.Dealer_name
FROM (SELECT Dealer_ID, count(DISTINCT Dealer_name) AS names FROM silver
      WHERE Dealer_ID IS NOT NULL AND Dealer_name IS NOT NULL GROUP BY Dealer_ID HAVING count(DISTINCT Dealer_name) > 1) n
JOIN dealer_chosen c ON c.Dealer_ID = n.Dealer_ID
