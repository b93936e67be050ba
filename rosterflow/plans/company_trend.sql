SELECT * FROM company_trend
