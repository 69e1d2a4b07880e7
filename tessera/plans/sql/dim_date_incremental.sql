, first_members AS (SELECT DISTINCT Date_ID FROM initial_rows),
new_members AS (
    SELECT DISTINCT Date_ID FROM increment_rows WHERE Date_ID NOT IN (SELECT Date_ID FROM first_members)
)
SELECT Date_ID, row_number() OVER (ORDER BY Date_ID) AS dim_date_key FROM first_members
UNION ALL
SELECT Date_ID, (SELECT count(*) FROM first_members) + row_number() OVER (ORDER BY Date_ID) FROM new_members
