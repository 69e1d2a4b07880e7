SELECT source_file, line_no, column_name, raw_value FROM (
    SELECT source_file, line_no, 'Revenue' AS column_name, Revenue AS raw_value, bad_Revenue AS bad FROM checked
    UNION ALL SELECT source_file, line_no, 'Units_Sold', Units_Sold, bad_Units_Sold FROM checked
    UNION ALL SELECT source_file, line_no, 'Day', "Day", bad_Day FROM checked
    UNION ALL SELECT source_file, line_no, 'Month', "Month", bad_Month FROM checked
    UNION ALL SELECT source_file, line_no, 'Year', "Year", bad_Year FROM checked
) WHERE bad
