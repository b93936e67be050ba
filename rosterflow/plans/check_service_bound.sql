SELECT s.period_order, s.countable_load AS core_load, b.modality_load
FROM service_weekly s
LEFT JOIN (SELECT period_order, sum(load) AS modality_load FROM modality_weekly
           WHERE modality IN ('MULTIMARCA', 'PITUTO') GROUP BY 1) b USING (period_order)
WHERE s.service = 'CORE SERVICE' AND s.countable_load > coalesce(b.modality_load, 0) + 1e-9
