SELECT * FROM (
    SELECT 'region_weekly' AS group_kind, period_label AS "group", sum(share_pct) AS share_total
    FROM region_weekly GROUP BY period_label
    UNION ALL
    SELECT 'modality_monthly', month_label, sum(close_share_pct)
    FROM modality_monthly GROUP BY month_label
) WHERE share_total IS NOT NULL AND abs(share_total - 100) > 0.01
