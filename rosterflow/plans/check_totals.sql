SELECT * FROM (
    SELECT 'region_volume' AS comparison, c.period_order, r.parts_total, c.volume AS whole_total,
           r.parts_total - c.volume AS difference
    FROM company_weekly c
    JOIN (SELECT period_order, sum(volume) AS parts_total FROM region_weekly GROUP BY 1) r
      USING (period_order)
    UNION ALL
    SELECT 'core_service_region_load', s.period_order, r.parts_total, s.countable_load,
           r.parts_total - s.countable_load
    FROM service_weekly s
    JOIN (SELECT period_order, sum(load) AS parts_total FROM service_region_capacity GROUP BY 1) r
      USING (period_order)
    WHERE s.service = 'CORE SERVICE'
) WHERE abs(difference) > 0.0001
