SELECT * FROM ranked_markup_anomalies
