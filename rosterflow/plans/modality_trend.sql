SELECT * FROM modality_trend
