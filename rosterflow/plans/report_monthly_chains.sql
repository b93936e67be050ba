SELECT * FROM chain_monthly
