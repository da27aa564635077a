"""Fraud model training, comparison, persistence and explainability."""
