SELECT * FROM markup_anomalies
