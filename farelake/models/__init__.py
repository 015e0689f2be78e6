"""Prediction and anomaly detection models trained on the event history."""
