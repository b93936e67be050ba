SELECT * FROM region_weekly
