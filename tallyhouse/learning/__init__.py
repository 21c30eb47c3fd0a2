"""Models trained on transactions: fraud scoring, anomaly detection, peer groups and forecasting."""
