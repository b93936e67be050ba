WITH cap AS (
    SELECT * FROM service_region_capacity WHERE period_order = (SELECT period_order FROM latest)
), eligible AS (
    SELECT * FROM cap WHERE mm_routes >= 2
    UNION ALL
    SELECT * FROM cap WHERE mm_load_per_route IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cap WHERE mm_routes >= 2)
)
SELECT region, mm_load_per_route, mm_routes, mm_load,
       CAST(row_number() OVER (ORDER BY mm_load_per_route DESC NULLS LAST, region) AS INTEGER) AS position
FROM eligible
