SELECT * FROM service_weekly
