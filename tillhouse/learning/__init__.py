"""ML models for forecasting, churn, segmentation, recommendations and anomaly detection."""
