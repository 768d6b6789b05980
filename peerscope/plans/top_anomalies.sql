SELECT * FROM top_anomalies
