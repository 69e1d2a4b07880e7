SELECT st.* FROM staged st, mark
WHERE regexp_full_match(st.Date_ID, 'DT[0-9]{5}') AND (mark.m IS NULL OR st.Date_ID > mark.m)
