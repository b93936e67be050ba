SELECT chain, rank, volume, share_pct, cum_pct, stores, points, people, delta_volume
FROM chain_weekly WHERE period_order = (SELECT period_order FROM latest)
