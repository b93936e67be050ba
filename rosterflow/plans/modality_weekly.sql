SELECT * FROM modality_weekly
