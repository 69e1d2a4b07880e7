SELECT * FROM staged WHERE file_time > (SELECT max(set_at) FROM load_marks)
