, totals AS (
    SELECT Branch_ID, Dealer_ID, CAST(coalesce(sum(Revenue), 0) AS BIGINT) AS revenue
    FROM silver WHERE Branch_ID IS NOT NULL AND Dealer_ID IS NOT NULL GROUP BY Branch_ID, Dealer_ID
)
SELECT Branch_ID, CAST(rnk AS INTEGER) AS "rank", Dealer_ID, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY Branch_ID ORDER BY revenue DESC, Dealer_ID ASC) AS rnk FROM totals
) WHERE rnk <= 5
