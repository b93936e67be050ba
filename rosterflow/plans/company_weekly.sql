SELECT * FROM company_weekly
