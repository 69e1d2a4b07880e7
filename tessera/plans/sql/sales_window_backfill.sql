, marks_ranked AS (
    SELECT last_load, row_number() OVER (ORDER BY last_load DESC) AS r
    FROM (SELECT DISTINCT last_load FROM load_marks WHERE last_load IS NOT NULL)
)
SELECT st.* FROM staged st
WHERE regexp_full_match(st.Date_ID, 'DT[0-9]{5}')
  AND st.Date_ID <= (SELECT last_load FROM marks_ranked WHERE r = 1)
  AND ((SELECT last_load FROM marks_ranked WHERE r = 2) IS NULL
       OR st.Date_ID > (SELECT last_load FROM marks_ranked WHERE r = 2))
