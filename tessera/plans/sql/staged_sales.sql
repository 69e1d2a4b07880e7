-- Staged and silver sales rows, derived from car_sales_feed with the staging rules:
-- copies of a line count once; numbers are read after trimming spaces (sign and digits, or
-- digits.digits truncated toward zero); a non-blank value that does not parse rejects the line.
WITH landed AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM car_sales_feed
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(Revenue), '[+-]?[0-9]+') THEN TRY_CAST(trim(Revenue) AS BIGINT)
             WHEN regexp_full_match(trim(Revenue), '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(regexp_extract(trim(Revenue), '^([+-]?[0-9]+)\.', 1) AS BIGINT) END AS v_Revenue,
        CASE WHEN regexp_full_match(trim(Units_Sold), '[+-]?[0-9]+') THEN TRY_CAST(trim(Units_Sold) AS BIGINT)
             WHEN regexp_full_match(trim(Units_Sold), '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(regexp_extract(trim(Units_Sold), '^([+-]?[0-9]+)\.', 1) AS BIGINT) END AS v_Units_Sold,
        CASE WHEN regexp_full_match(trim("Day"), '[+-]?[0-9]+') THEN TRY_CAST(trim("Day") AS INTEGER)
             WHEN regexp_full_match(trim("Day"), '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(regexp_extract(trim("Day"), '^([+-]?[0-9]+)\.', 1) AS INTEGER) END AS v_Day,
        CASE WHEN regexp_full_match(trim("Month"), '[+-]?[0-9]+') THEN TRY_CAST(trim("Month") AS INTEGER)
             WHEN regexp_full_match(trim("Month"), '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(regexp_extract(trim("Month"), '^([+-]?[0-9]+)\.', 1) AS INTEGER) END AS v_Month,
        CASE WHEN regexp_full_match(trim("Year"), '[+-]?[0-9]+') THEN TRY_CAST(trim("Year") AS INTEGER)
             WHEN regexp_full_match(trim("Year"), '[+-]?[0-9]+\.[0-9]+') THEN TRY_CAST(regexp_extract(trim("Year"), '^([+-]?[0-9]+)\.', 1) AS INTEGER) END AS v_Year
    FROM landed
),
checked AS (
    SELECT *,
        (Revenue IS NOT NULL AND trim(Revenue) <> '' AND v_Revenue IS NULL) AS bad_Revenue,
        (Units_Sold IS NOT NULL AND trim(Units_Sold) <> '' AND v_Units_Sold IS NULL) AS bad_Units_Sold,
        ("Day" IS NOT NULL AND trim("Day") <> '' AND v_Day IS NULL) AS bad_Day,
        ("Month" IS NOT NULL AND trim("Month") <> '' AND v_Month IS NULL) AS bad_Month,
        ("Year" IS NOT NULL AND trim("Year") <> '' AND v_Year IS NULL) AS bad_Year
    FROM parsed
),
staged AS (
    SELECT source_file, line_no, file_time, Branch_ID, Dealer_ID, Model_ID,
           v_Revenue AS Revenue, v_Units_Sold AS Units_Sold, Date_ID, v_Day AS "Day",
           v_Month AS "Month", v_Year AS "Year", BranchName, DealerName AS Dealer_name
    FROM checked
    WHERE NOT (bad_Revenue OR bad_Units_Sold OR bad_Day OR bad_Month OR bad_Year)
),
silver AS (
    SELECT *,
        CASE WHEN Model_ID IS NULL THEN NULL
             WHEN strpos(Model_ID, '-') = 0 THEN Model_ID
             ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END AS model_category,
        CAST(Revenue AS DOUBLE) / NULLIF(CAST(Units_Sold AS DOUBLE), 0) AS RevPerUnit
    FROM staged
    WHERE regexp_full_match(Date_ID, 'DT[0-9]{5}')
),
mark AS (
    SELECT max(last_load) AS m FROM load_marks
),
initial_rows AS (
    SELECT s.* FROM silver s, mark WHERE mark.m IS NULL OR s.Date_ID <= mark.m
),
increment_rows AS (
    SELECT s.* FROM silver s, mark WHERE mark.m IS NOT NULL AND s.Date_ID > mark.m
)
