SELECT * FROM client_weekly
