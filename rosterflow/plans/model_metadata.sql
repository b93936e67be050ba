SELECT l.period_label AS latest_period_label, c.previous_period_label,
       (SELECT period_label FROM period_calendar ORDER BY period_order LIMIT 1) AS min_period_label,
       l.period_label AS max_period_label,
       (SELECT count(*) FROM valid_sources) AS valid_files,
       (SELECT count(*) FROM file_manifest) AS manifest_files,
       (SELECT max(loaded_at) FROM valid_sources) AS last_loaded_at,
       (SELECT count(*) FROM quality_report WHERE severity = 'ERROR' AND affected_count > 0) AS error_checks,
       (SELECT count(*) FROM quality_report WHERE severity = 'WARN' AND affected_count > 0) AS warn_checks,
       (SELECT count(*) FROM quality_report WHERE severity = 'INFO' AND affected_count > 0) AS info_checks
FROM latest l JOIN period_calendar c USING (period_order)
