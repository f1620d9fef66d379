"""Identify direct providers. Employment records have no ID, so they are joined by name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from tandemhours.functions.text import match_key, matches_any
from tandemhours.operators.skew import join_aggregate, left_join_nullable_key
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.sources.tables import Tables

# Defaults for providers with no matching employment record or contact.
_UNMATCHED_DEFAULTS = {"employee_rows": 0, "analyst_rows": 0, "weight": 1}


def build_staff_records(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return contacts with ``employee_rows``, ``analyst_rows`` and ``weight`` columns added.

    The weight is the number of matching non-analyst records. The report multiplies a provider's
    direct time by it, so 0 excludes the provider and a duplicate record doubles their hours.
    Records are aggregated by name before the join, so common names do not cause fan-out.
    """
    is_analyst = matches_any("employment_position", rules.analyst_positions)
    record_counts = (
        tables["employees"]
        .groupBy(
            match_key("employee_first_name").alias("first_key"),
            match_key("employee_last_name").alias("last_key"),
        )
        .agg(
            count("*").alias("employee_rows"),
            count_if(is_analyst).alias("analyst_rows"),
        )
        .withColumn("weight", expr("employee_rows - analyst_rows"))
    )
    join_keys = {
        "first_key": match_key("first_name"),
        "last_key": match_key("last_name"),
    }
    contacts = tables["contacts"].withColumns(join_keys)
    return (
        join_aggregate(contacts, record_counts, list(join_keys), "left")
        .drop(*join_keys)
        .fillna(_UNMATCHED_DEFAULTS)
    )


def with_staff_record(
    df: DataFrame, staff: DataFrame, provider_col: str, salt_col: str | None = None
) -> DataFrame:
    """Add the name, record counts and weight of the provider identified by ``provider_col``."""
    lookup = staff.withColumnRenamed("contact_id", provider_col)
    return left_join_nullable_key(df, lookup, provider_col, salt_col).fillna(
        _UNMATCHED_DEFAULTS
    )


def get_billing_providers(entries: DataFrame) -> DataFrame:
    """Each ``provider_contact_id`` that billed an entry."""
    return entries.select("provider_contact_id").dropna().distinct()
