SELECT * FROM service_monthly
