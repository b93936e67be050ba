SELECT * FROM quality_report
