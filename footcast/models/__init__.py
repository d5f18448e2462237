"""Estimators and fitted models for feature transformation and forecasting."""
