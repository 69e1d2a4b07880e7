, withdrawn AS (
    SELECT source_file FROM car_sales_feed ORDER BY file_time DESC, source_file DESC LIMIT 1
),
left_first AS (SELECT * FROM initial_rows WHERE source_file NOT IN (SELECT source_file FROM withdrawn)),
left_second AS (
    SELECT * FROM (
        SELECT * FROM increment_rows
        UNION ALL SELECT * FROM silver WHERE (SELECT m FROM mark) IS NULL)
    WHERE source_file NOT IN (SELECT source_file FROM withdrawn)
    QUALIFY row_number() OVER (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID
                               ORDER BY file_time DESC, source_file DESC, line_no DESC) = 1
)
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, Revenue, Units_Sold, RevPerUnit
FROM left_first WHERE (SELECT m FROM mark) IS NOT NULL
UNION ALL
SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, Revenue, Units_Sold, RevPerUnit FROM left_second
