SELECT month_label, mm_pct, pi_pct FROM service_mix_monthly
WHERE mm_pct IS NOT NULL AND pi_pct IS NOT NULL AND abs(mm_pct + pi_pct - 100) > 0.01
