, d_model AS (
    SELECT Model_ID, min(model_category) AS model_category,
           row_number() OVER (ORDER BY Model_ID) AS dim_model_key
    FROM silver WHERE Model_ID IS NOT NULL GROUP BY Model_ID
),
d_branch AS (
    SELECT Branch_ID, BranchName, row_number() OVER (ORDER BY Branch_ID) AS dim_branch_key FROM (
        SELECT Branch_ID, BranchName, row_number() OVER (PARTITION BY Branch_ID ORDER BY Date_ID DESC, BranchName DESC NULLS LAST) AS rn
        FROM silver WHERE Branch_ID IS NOT NULL) WHERE rn = 1
),
d_dealer AS (
    SELECT Dealer_ID, Dealer_name, row_number() OVER (ORDER BY Dealer_ID) AS dim_dealer_key FROM (
        SELECT Dealer_ID, Dealer_name, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, Dealer_name DESC NULLS LAST) AS rn
        FROM silver WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
),
d_date AS (
    SELECT Date_ID, row_number() OVER (ORDER BY Date_ID) AS dim_date_key
    FROM (SELECT DISTINCT Date_ID FROM silver)
),
fact AS (
    SELECT s.Revenue, s.Units_Sold, s.RevPerUnit, m.dim_model_key, b.dim_branch_key,
           d.dim_dealer_key, t.dim_date_key
    FROM silver s
    LEFT JOIN d_model m ON m.Model_ID = s.Model_ID
    LEFT JOIN d_branch b ON b.Branch_ID = s.Branch_ID
    LEFT JOIN d_dealer d ON d.Dealer_ID = s.Dealer_ID
    LEFT JOIN d_date t ON t.Date_ID = s.Date_ID
)
