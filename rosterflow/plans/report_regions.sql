SELECT rank, region, volume, share_pct, stores, points, clients, mean_frequency,
       points_per_store, clients_per_store, volume_per_store
FROM region_weekly WHERE period_order = (SELECT period_order FROM latest)
