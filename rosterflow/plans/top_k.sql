SELECT client AS name, rank, volume, share_pct, stores, points
FROM client_weekly WHERE period_order = (SELECT period_order FROM latest) AND rank <= 20
