"""Readers for source tables in a directory or database, and for CSV output of earlier runs."""
