"""Validate the manually maintained location lookup and normalize raw location names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from tandemhours.functions.text import blank_to_null, clean_clinic, is_diagnostics
from tandemhours.operators.skew import salted_join
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.sources.csv_files import empty_as_null
from tandemhours.workspace import materialize


def clean_lookup(lookup: DataFrame) -> DataFrame:
    """Drop rows with nulls or empty strings and deduplicate. Whitespace-only values are kept."""
    return empty_as_null(lookup).dropna().distinct()


def find_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Return cleaned lookup rows whose ID has multiple names or whose name has multiple IDs.

    Uses counts and salted joins instead of collecting each group, so a name shared by thousands
    of IDs does not overload a single task.
    """
    counted_pairs = pairs = materialize(clean_lookup(lookup))
    for key, salt_col, count_col in (
        ("location_id", "location_name", "names_for_id"),
        ("location_name", "location_id", "ids_for_name"),
    ):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        counted_pairs = salted_join(
            counted_pairs, duplicate_keys, key, salt_col, "left", census=pairs
        ).fillna({count_col: 1})
    conflict_kind = (
        when(col("ids_for_name") == 1, "several_names")
        .when(col("names_for_id") == 1, "several_ids")
        .otherwise("both")
    )
    return counted_pairs.filter("names_for_id > 1 OR ids_for_name > 1").select(
        *pairs.columns,
        "names_for_id",
        "ids_for_name",
        conflict_kind.alias("conflict_kind")
    )


def build_clinic_name_map(
    clients: DataFrame, entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each raw office or service location to its cleaned name, with client and entry counts.

    Names are aggregated first, so cleaning runs once per distinct name instead of once per row.
    """
    offices = clients.selectExpr(
        "client_office_location_name AS raw_name", "true AS is_office"
    )
    service_locations = entries.selectExpr(
        "service_location_name AS raw_name", "false AS is_office"
    )
    return (
        offices.unionByName(service_locations)
        .dropna()
        .groupBy("raw_name")
        .agg(
            expr("count_if(is_office) AS client_count"),
            expr("count_if(NOT is_office) AS entry_count"),
        )
        .withColumn("clean_name", clean_clinic("raw_name", rules))
        .select(
            "raw_name",
            "clean_name",
            blank_to_null("clean_name").alias("location_name"),
            is_diagnostics("clean_name").alias("is_diagnostics"),
            "client_count",
            "entry_count",
        )
    )
