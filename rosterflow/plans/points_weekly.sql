SELECT * FROM points_weekly
