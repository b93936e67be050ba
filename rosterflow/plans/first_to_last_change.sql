WITH ends AS (
    SELECT *, row_number() OVER (ORDER BY period_year, period_month) AS first_rank,
              row_number() OVER (ORDER BY period_year DESC, period_month DESC) AS last_rank
    FROM capacity_monthly
)
SELECT f.month_label AS first_month, l.month_label AS last_month,
       100.0 * (l.close_volume - f.close_volume) / nullif(f.close_volume, 0) AS volume_change_pct,
       100.0 * (l.close_stores - f.close_stores) / nullif(f.close_stores, 0) AS stores_change_pct,
       100.0 * (l.close_points - f.close_points) / nullif(f.close_points, 0) AS points_change_pct,
       l.mm_people - f.mm_people AS mm_people_change
FROM ends f JOIN ends l ON f.first_rank = 1 AND l.last_rank = 1
