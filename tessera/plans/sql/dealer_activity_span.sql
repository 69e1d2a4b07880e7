SELECT Dealer_ID, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id,
       count(DISTINCT Branch_ID) AS branches, count(*) AS sales
FROM silver WHERE Dealer_ID IS NOT NULL GROUP BY Dealer_ID
