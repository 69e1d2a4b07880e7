SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, Revenue, Units_Sold, RevPerUnit, source_file, line_no, versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID
                                 ORDER BY file_time DESC, source_file DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID) AS versions
    FROM silver
) WHERE rn = 1
