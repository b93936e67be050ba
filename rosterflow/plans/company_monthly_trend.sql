SELECT * FROM company_monthly_trend
