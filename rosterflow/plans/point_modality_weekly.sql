SELECT * FROM point_modality_weekly
