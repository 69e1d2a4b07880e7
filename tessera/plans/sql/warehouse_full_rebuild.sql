SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, Revenue, Units_Sold, RevPerUnit FROM silver
