, first_members AS (SELECT DISTINCT Model_ID, model_category FROM initial_rows WHERE Model_ID IS NOT NULL),
new_members AS (
    SELECT DISTINCT Model_ID, model_category FROM increment_rows
    WHERE Model_ID IS NOT NULL AND Model_ID NOT IN (SELECT Model_ID FROM first_members)
)
SELECT Model_ID, model_category, row_number() OVER (ORDER BY Model_ID) AS dim_model_key FROM first_members
UNION ALL
SELECT Model_ID, model_category,
       (SELECT count(*) FROM first_members) + row_number() OVER (ORDER BY Model_ID) FROM new_members
