, first_members AS (
    SELECT Dealer_ID, Dealer_name FROM (
        SELECT Dealer_ID, Dealer_name, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, Dealer_name DESC NULLS LAST) AS rn
        FROM initial_rows WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
),
second_members AS (
    SELECT Dealer_ID, Dealer_name FROM (
        SELECT Dealer_ID, Dealer_name, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, Dealer_name DESC NULLS LAST) AS rn
        FROM increment_rows WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
),
first_keys AS (
    SELECT Dealer_ID, row_number() OVER (ORDER BY Dealer_ID) AS k FROM first_members
),
new_keys AS (
    SELECT Dealer_ID, (SELECT count(*) FROM first_members) + row_number() OVER (ORDER BY Dealer_ID) AS k
    FROM second_members WHERE Dealer_ID NOT IN (SELECT Dealer_ID FROM first_members)
),
all_keys AS (SELECT * FROM first_keys UNION ALL SELECT * FROM new_keys)
SELECT a.Dealer_ID,
       CASE WHEN s.Dealer_ID IS NOT NULL THEN s.Dealer_name ELSE f.Dealer_name END AS Dealer_name,
       a.k AS dim_dealer_key
FROM all_keys a
LEFT JOIN second_members s ON s.Dealer_ID = a.Dealer_ID
LEFT JOIN first_members f ON f.Dealer_ID = a.Dealer_ID
