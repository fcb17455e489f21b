"""Scoring, imputation and forecasting models trained on published orders."""
