SELECT * FROM service_mix_monthly
