SELECT s.* FROM silver s, mark WHERE mark.m IS NULL OR s.Date_ID > mark.m
