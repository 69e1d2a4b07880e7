, members AS (
    SELECT Dealer_ID, Dealer_name FROM (
        SELECT Dealer_ID, Dealer_name, row_number() OVER (PARTITION BY Dealer_ID ORDER BY Date_ID DESC, Dealer_name DESC NULLS LAST) AS rn
        FROM silver WHERE Dealer_ID IS NOT NULL) WHERE rn = 1
)
SELECT Dealer_ID, Dealer_name, row_number() OVER (ORDER BY Dealer_ID) AS dim_dealer_key FROM members
