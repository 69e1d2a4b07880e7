SELECT Date_ID, row_number() OVER (ORDER BY Date_ID) AS dim_date_key
FROM (SELECT DISTINCT Date_ID FROM silver WHERE Date_ID IS NOT NULL)
