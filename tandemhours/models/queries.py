"""Entry points that run each model on a directory of Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tandemhours.functions.clock import start_of_day
from tandemhours.models.forecast import forecast_daily_hours
from tandemhours.models.locations import predict_locations
from tandemhours.models.red_month import predict_red_month_risk
from tandemhours.models.segments import assign_segments, build_work_profiles
from tandemhours.models.unusual import score_entries
from tandemhours.periods import DEFAULT_MONTH, DEFAULT_QUARTER, Period
from tandemhours.plans.entries import CLIENT_ROLES, select_entries
from tandemhours.rules import DIRECT
from tandemhours.sources.tables import load_parquet_tables


def predict_red_month(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Predict, as of mid-month, each provider's risk of ending the month in the red band."""
    return predict_red_month_risk(
        select_entries(load_parquet_tables(spark, data_dir), CLIENT_ROLES), month
    )


def forecast_direct_hours(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_QUARTER,
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast direct hours per office for a period's last ``days_ahead`` days from earlier days."""
    tables = load_parquet_tables(spark, data_dir)
    cutoff = period.end - timedelta(days=days_ahead)
    return forecast_daily_hours(
        select_entries(tables, [DIRECT]),
        tables["therapy_clients"],
        history=Period(period.start, cutoff),
        horizon=Period(cutoff, period.end),
    )


def provider_work_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster providers by when and how much they work."""
    entries = select_entries(load_parquet_tables(spark, data_dir), [DIRECT])
    return assign_segments(build_work_profiles(entries), segments)


def impute_service_location(
    spark: SparkSession, data_dir: str, start_date: date = DEFAULT_MONTH
) -> DataFrame:
    """Predict locations for direct sessions from ``start_date`` onward, training on earlier ones."""
    sessions = select_entries(load_parquet_tables(spark, data_dir), [DIRECT]).filter(
        "client_contact_id IS NOT NULL"
    )
    is_training = sessions.service_start_time < start_of_day(start_date)
    return predict_locations(
        sessions.filter(is_training), sessions.filter(~is_training)
    ).selectExpr(
        "billing_entry_id",
        "service_location_name AS recorded_location",
        "predicted_location",
    )


def unusual_entry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all billing entries by how anomalous they are for their provider and client."""
    tables = load_parquet_tables(spark, data_dir)
    return score_entries(
        tables["billing_entries"], tables["service_codes"], tables["therapy_clients"]
    )
