SELECT * FROM modality_monthly
