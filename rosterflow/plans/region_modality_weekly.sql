SELECT * FROM region_modality_weekly
