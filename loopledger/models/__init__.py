"""Imputation, forecasting, clustering and anomaly detection models for detector metadata."""
