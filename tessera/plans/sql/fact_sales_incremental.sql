, d_model AS (
    SELECT Model_ID, row_number() OVER (ORDER BY Model_ID) AS k FROM (SELECT DISTINCT Model_ID FROM initial_rows WHERE Model_ID IS NOT NULL)
    UNION ALL
    SELECT Model_ID, (SELECT count(DISTINCT Model_ID) FROM initial_rows) + row_number() OVER (ORDER BY Model_ID)
    FROM (SELECT DISTINCT Model_ID FROM increment_rows WHERE Model_ID IS NOT NULL
          AND Model_ID NOT IN (SELECT Model_ID FROM initial_rows WHERE Model_ID IS NOT NULL))
),
d_branch AS (
    SELECT Branch_ID, row_number() OVER (ORDER BY Branch_ID) AS k FROM (SELECT DISTINCT Branch_ID FROM initial_rows WHERE Branch_ID IS NOT NULL)
    UNION ALL
    SELECT Branch_ID, (SELECT count(DISTINCT Branch_ID) FROM initial_rows) + row_number() OVER (ORDER BY Branch_ID)
    FROM (SELECT DISTINCT Branch_ID FROM increment_rows WHERE Branch_ID IS NOT NULL
          AND Branch_ID NOT IN (SELECT Branch_ID FROM initial_rows WHERE Branch_ID IS NOT NULL))
),
d_dealer AS (
    SELECT Dealer_ID, row_number() OVER (ORDER BY Dealer_ID) AS k FROM (SELECT DISTINCT Dealer_ID FROM initial_rows WHERE Dealer_ID IS NOT NULL)
    UNION ALL
    SELECT Dealer_ID, (SELECT count(DISTINCT Dealer_ID) FROM initial_rows) + row_number() OVER (ORDER BY Dealer_ID)
    FROM (SELECT DISTINCT Dealer_ID FROM increment_rows WHERE Dealer_ID IS NOT NULL
          AND Dealer_ID NOT IN (SELECT Dealer_ID FROM initial_rows WHERE Dealer_ID IS NOT NULL))
),
d_date AS (
    SELECT Date_ID, row_number() OVER (ORDER BY Date_ID) AS k FROM (SELECT DISTINCT Date_ID FROM initial_rows)
    UNION ALL
    SELECT Date_ID, (SELECT count(DISTINCT Date_ID) FROM initial_rows) + row_number() OVER (ORDER BY Date_ID)
    FROM (SELECT DISTINCT Date_ID FROM increment_rows WHERE Date_ID NOT IN (SELECT Date_ID FROM initial_rows))
),
latest AS (
    SELECT * FROM increment_rows
    QUALIFY row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID
                               ORDER BY file_time DESC, source_file DESC, line_no DESC) = 1
),
keyed AS (
    SELECT 0 AS side, s.Revenue, s.Units_Sold, s.RevPerUnit, m.k AS dim_model_key, b.k AS dim_branch_key,
           d.k AS dim_dealer_key, t.k AS dim_date_key
    FROM initial_rows s
    LEFT JOIN d_model m ON m.Model_ID = s.Model_ID LEFT JOIN d_branch b ON b.Branch_ID = s.Branch_ID
    LEFT JOIN d_dealer d ON d.Dealer_ID = s.Dealer_ID LEFT JOIN d_date t ON t.Date_ID = s.Date_ID
    UNION ALL
    SELECT 1, s.Revenue, s.Units_Sold, s.RevPerUnit, m.k, b.k, d.k, t.k
    FROM latest s
    LEFT JOIN d_model m ON m.Model_ID = s.Model_ID LEFT JOIN d_branch b ON b.Branch_ID = s.Branch_ID
    LEFT JOIN d_dealer d ON d.Dealer_ID = s.Dealer_ID LEFT JOIN d_date t ON t.Date_ID = s.Date_ID
)
SELECT Revenue, Units_Sold, RevPerUnit, dim_model_key, dim_branch_key, dim_dealer_key, dim_date_key
FROM keyed o
WHERE side = 1 OR NOT EXISTS (
    SELECT 1 FROM keyed n WHERE n.side = 1
      AND n.dim_model_key IS NOT DISTINCT FROM o.dim_model_key AND n.dim_branch_key IS NOT DISTINCT FROM o.dim_branch_key
      AND n.dim_dealer_key IS NOT DISTINCT FROM o.dim_dealer_key AND n.dim_date_key IS NOT DISTINCT FROM o.dim_date_key)
