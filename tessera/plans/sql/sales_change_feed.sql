, compared AS (
    SELECT *, lag(Revenue) OVER w AS old_revenue, lag(Units_Sold) OVER w AS old_units, row_number() OVER w AS rn
    FROM silver
    WINDOW w AS (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY file_time, source_file, line_no)
)
SELECT source_file, line_no, Branch_ID, Dealer_ID, Model_ID, Date_ID,
       CASE WHEN rn = 1 THEN 'new' ELSE 'revised' END AS change, Revenue, Units_Sold, old_revenue, old_units
FROM compared
WHERE rn = 1 OR Revenue IS DISTINCT FROM old_revenue OR Units_Sold IS DISTINCT FROM old_units
