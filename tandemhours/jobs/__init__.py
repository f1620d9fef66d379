"""Batch ETL jobs: the daily run and its individual stages."""
