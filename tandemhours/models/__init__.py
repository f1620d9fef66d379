"""Deterministic models for prediction, clustering and anomaly scoring."""
