"""Supervision reporting for therapy clinics, built on Spark.

Computes, per provider and clinic, the billed direct-service hours, the hours that overlap a
supervisor's time with the same client, and the supervised percentage.
"""

__version__ = "0.1.0"
