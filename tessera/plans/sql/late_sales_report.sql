SELECT st.source_file, st.line_no, st.file_time, st.Date_ID, min(k.last_load) AS passed_mark, st.Revenue
FROM staged st JOIN load_marks k ON st.Date_ID <= k.last_load AND st.file_time > k.set_at
WHERE regexp_full_match(st.Date_ID, 'DT[0-9]{5}')
GROUP BY st.source_file, st.line_no, st.file_time, st.Date_ID, st.Revenue
