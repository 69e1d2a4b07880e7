-- The typed tables the warehouse creates, one row per column in declared order.
SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type FROM (VALUES
    ('staging', 1, 'source_file', 'string'),
    ('staging', 2, 'line_no', 'int'),
    ('staging', 3, 'file_time', 'timestamp_ntz'),
    ('staging', 4, 'Branch_ID', 'string'),
    ('staging', 5, 'Dealer_ID', 'string'),
    ('staging', 6, 'Model_ID', 'string'),
    ('staging', 7, 'Revenue', 'bigint'),
    ('staging', 8, 'Units_Sold', 'bigint'),
    ('staging', 9, 'Date_ID', 'string'),
    ('staging', 10, 'Day', 'int'),
    ('staging', 11, 'Month', 'int'),
    ('staging', 12, 'Year', 'int'),
    ('staging', 13, 'BranchName', 'string'),
    ('staging', 14, 'Dealer_name', 'string'),
    ('state', 1, 'last_load', 'string'),
    ('state', 2, 'set_at', 'timestamp_ntz'),
    ('silver', 1, 'source_file', 'string'),
    ('silver', 2, 'line_no', 'int'),
    ('silver', 3, 'file_time', 'timestamp_ntz'),
    ('silver', 4, 'Branch_ID', 'string'),
    ('silver', 5, 'Dealer_ID', 'string'),
    ('silver', 6, 'Model_ID', 'string'),
    ('silver', 7, 'Revenue', 'bigint'),
    ('silver', 8, 'Units_Sold', 'bigint'),
    ('silver', 9, 'Date_ID', 'string'),
    ('silver', 10, 'Day', 'int'),
    ('silver', 11, 'Month', 'int'),
    ('silver', 12, 'Year', 'int'),
    ('silver', 13, 'BranchName', 'string'),
    ('silver', 14, 'Dealer_name', 'string'),
    ('silver', 15, 'model_category', 'string'),
    ('silver', 16, 'RevPerUnit', 'double'),
    ('dim_model', 1, 'Model_ID', 'string'),
    ('dim_model', 2, 'model_category', 'string'),
    ('dim_model', 3, 'dim_model_key', 'bigint'),
    ('dim_branch', 1, 'Branch_ID', 'string'),
    ('dim_branch', 2, 'BranchName', 'string'),
    ('dim_branch', 3, 'dim_branch_key', 'bigint'),
    ('dim_dealer', 1, 'Dealer_ID', 'string'),
    ('dim_dealer', 2, 'Dealer_name', 'string'),
    ('dim_dealer', 3, 'dim_dealer_key', 'bigint'),
    ('dim_date', 1, 'Date_ID', 'string'),
    ('dim_date', 2, 'dim_date_key', 'bigint'),
    ('factsales', 1, 'Revenue', 'bigint'),
    ('factsales', 2, 'Units_Sold', 'bigint'),
    ('factsales', 3, 'RevPerUnit', 'double'),
    ('factsales', 4, 'dim_model_key', 'bigint'),
    ('factsales', 5, 'dim_branch_key', 'bigint'),
    ('factsales', 6, 'dim_dealer_key', 'bigint'),
    ('factsales', 7, 'dim_date_key', 'bigint')
) AS t(table_name, position, column_name, data_type)
