"""Data quality checks for billing data and saved runs, and report-to-source reconciliation."""
