"""Models for prediction, segmentation, forecasting, template mining and anomaly detection."""
