SELECT period_label, modality, load, people, routes, stores, points,
       round(100 * load / nullif(sum(load) OVER (), 0), 4) AS share_pct
FROM modality_weekly
WHERE period_order = (SELECT period_order FROM latest)
  AND modality IN ('MULTIMARCA', 'PITUTO', 'BREDEN', 'PROPAL')
