"""Forecasting models: per-series models fitted in Arrow batches and pooled MLlib models."""
