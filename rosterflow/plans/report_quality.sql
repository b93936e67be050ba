SELECT period_label, severity, check_name, affected_count, detail
FROM quality_report WHERE period_order = (SELECT period_order FROM latest)
