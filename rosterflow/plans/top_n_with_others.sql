SELECT region, volume, share_pct, stores, points, clients
FROM region_weekly WHERE period_order = (SELECT period_order FROM latest) AND rank <= 8
UNION ALL
SELECT 'OTRAS REGIONES', sum(volume), sum(share_pct), sum(stores), sum(points), max(clients)
FROM region_weekly WHERE period_order = (SELECT period_order FROM latest) AND rank > 8
HAVING count(*) > 0
