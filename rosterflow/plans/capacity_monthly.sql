SELECT * FROM capacity_monthly
