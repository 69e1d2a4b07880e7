SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, count(*) AS row_count,
       count(DISTINCT Revenue) AS revenues, count(DISTINCT source_file) AS files
FROM silver GROUP BY Branch_ID, Dealer_ID, Model_ID, Date_ID HAVING count(*) > 1
