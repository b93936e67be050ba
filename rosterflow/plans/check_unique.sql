SELECT 'points_weekly' AS dataset,
       concat_ws('|', coalesce(CAST(period_order AS VARCHAR), ''), coalesce(chain, ''),
                 coalesce(store_code, ''), coalesce(client, '')) AS key_value,
       count(*) AS rows
FROM points_weekly GROUP BY period_order, chain, store_code, client HAVING count(*) > 1
UNION ALL
SELECT 'region_weekly', concat_ws('|', coalesce(CAST(period_order AS VARCHAR), ''), coalesce(region, '')),
       count(*)
FROM region_weekly GROUP BY period_order, region HAVING count(*) > 1
