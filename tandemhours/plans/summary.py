"""Aggregate the hours detail into hours per provider and clinic.

Every step handles each ``run_date`` independently, so multiple runs can be processed in one pass.
Steps that select a first or last row use an explicit ordering and do not depend on input order.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tandemhours import schemas
from tandemhours.functions.columns import nulls_last
from tandemhours.functions.hours import decimal_lit, hours_or_zero
from tandemhours.functions.text import (
    blank_to_null,
    clean_clinic,
    display_name,
    is_diagnostics,
)
from tandemhours.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    join_aggregate,
)
from tandemhours.rules import DEFAULT_RULES, DIRECT_ONLY_ROW, OVERLAP_ROW, Rules
from tandemhours.schemas import HOURS
from tandemhours.workspace import (
    materialize_and_clean_up,
    materialize,
    materialize_with_updates,
)

log = logging.getLogger(__name__)

_DETAIL_COLUMNS = schemas.with_run_date_field(schemas.DETAIL).names
_PROVIDER_OFFICE_KEY = ("run_date", "direct_provider_id", "client_office_location_name")

# Deduplication key for a provider's rows. The supervisor is not part of the key, so two
# supervisors with equal hours count as one.
_DEDUP_KEY = (
    "client_contact_id",
    "client_office_location_name",
    "direct_hours",
    "supervision_hours",
    "row_type",
    "direct_service_location_name",
)

# Non-key columns, in the sort order used to rank duplicates.
LABEL_COLUMNS = (
    "client_full_name",
    "direct_last_name",
    "direct_first_name",
    "supervisor_last_name",
    "supervisor_first_name",
    "supervisor_service_location_name",
)


def summary_order() -> list[Column]:
    """Return the sort order for saved summary files."""
    return [asc_nulls_last("clinic"), asc_nulls_last("direct_provider_name")]


def with_row_type(detail: DataFrame) -> DataFrame:
    """Default ``row_type`` to direct-only for older pulls that lack it, so their hours are summed."""
    if "row_type" in detail.columns:
        return detail
    log.warning("The detail has no row_type column; overlap hours may count twice")
    return detail.withColumn("row_type", lit(DIRECT_ONLY_ROW))


def merge_duplicates(
    detail: DataFrame, *count_aggs: Column, save: bool = False
) -> DataFrame:
    """Deduplicate the detail, adding the ``count_aggs`` aggregates for each duplicate group.

    Each label column takes its first non-null value in the group. Rows with a null provider are
    duplicates only if all columns match. One shuffle removes both exact and key-based duplicates.

    Only rows with a duplicate key hash are shuffled. The rest pass through unchanged, with counts
    of 1. The detail is scanned three times, so it should be materialized. With ``save``, it is
    scanned twice and the result is materialized in the shared folder.
    """
    null_provider_key = when(isnull("direct_provider_id"), struct(*LABEL_COLUMNS))
    key_cols = "direct_provider_id", "run_date", *_DEDUP_KEY
    hashed = detail.withColumn("key_hash", xxhash64(*key_cols, null_provider_key))
    hash_counts = hashed.groupBy("key_hash").count()
    duplicate_hashes = broadcast_if_small(
        materialize(hash_counts.filter("count > 1").drop("count"))
    )
    first_label_aggs = [
        expr(
            f"(min(struct({', '.join(LABEL_COLUMNS[: rank + 1])})) FILTER (WHERE {label} IS NOT NULL))"
            f".{label} AS {label}"
        )
        for rank, label in enumerate(LABEL_COLUMNS)
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*key_cols, null_provider_key.alias("whole_row"))
        return grouped.agg(*first_label_aggs, *count_aggs).drop("whole_row")

    deduplicated = deduplicate(hashed.join(duplicate_hashes, "key_hash", "left_semi"))
    count_fields = (
        field for field in deduplicated.schema if field.name not in _DETAIL_COLUMNS
    )
    passthrough_cols = [
        *_DETAIL_COLUMNS,
        *(lit(1).cast(c.dataType).alias(c.name) for c in count_fields),
    ]
    if save:
        flagged = hashed.join(
            duplicate_hashes.withColumn("is_repeated", lit(True)), "key_hash", "left"
        )
        return materialize_with_updates(
            flagged.select(*passthrough_cols, "is_repeated"), "is_repeated", deduplicate
        )
    unique_rows = hashed.join(duplicate_hashes, "key_hash", "left_anti").select(
        *passthrough_cols
    )
    return deduplicated.select(*unique_rows.columns).union(unique_rows)


def supervisor_names(detail: DataFrame) -> DataFrame:
    """Return the distinct supervisor names per run, skipping those with a null first or last name."""
    names = detail.select("run_date", "supervisor_first_name", "supervisor_last_name")
    return names.dropna().distinct()


def exclude_supervisors(
    detail: DataFrame, supervisors: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose direct provider's name exactly matches a supervisor's name.

    This also drops other people with the same name. ``supervisors`` is the materialized output of
    ``supervisor_names`` and is computed from ``detail`` by default.
    """
    if supervisors is None:
        supervisors = materialize(supervisor_names(detail))
    return _join_supervisors(detail, supervisors, "left_anti").select(*detail.columns)


def with_supervisor_flag(detail: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Add ``is_supervisor``, which is true for the rows that ``exclude_supervisors`` drops."""
    return _join_supervisors(detail, supervisors, "left").fillna(
        {"is_supervisor": False}
    )


def _join_supervisors(detail: DataFrame, supervisors: DataFrame, how: str) -> DataFrame:
    join_keys = ["run_date", "direct_first_name", "direct_last_name"]
    flagged = supervisors.toDF(*join_keys).withColumn("is_supervisor", lit(True))
    if is_broadcastable(flagged):
        return detail.join(broadcast(flagged), join_keys, how)
    return join_aggregate(detail, flagged, join_keys, how)


def collapse_supervisors(detail: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the rows of each provider and office into subtotals that can be summed.

    Overlap rows are grouped by client and location and take the maximum direct hours, so time
    under multiple supervisors counts once. Direct-only rows are summed into a single subtotal.
    All other rows form a group with a null ``row_type`` and zero hours.
    """
    client = col("client_contact_id")
    location = col("direct_service_location_name")
    row_type = col("row_type")
    is_overlap = (row_type == OVERLAP_ROW) & client.isNotNull() & location.isNotNull()
    is_direct_only = row_type == DIRECT_ONLY_ROW
    is_counted = is_overlap | is_direct_only
    direct = col("direct_hours")
    supervision = col("supervision_hours")

    # Overlap rows sort first, by client and location. Direct-only rows also sort by their hours.
    tie_breakers = [when(is_direct_only, hours) for hours in (direct, supervision)]
    location_rank = struct(is_direct_only, *nulls_last(client, *tie_breakers), location)
    direct_subtotal = coalesce(
        F.max(when(is_overlap, direct)), F.sum(when(is_direct_only, direct))
    )
    supervision_subtotal = F.sum(when(is_counted, supervision))
    return (
        detail.filter("direct_provider_id IS NOT NULL")
        .groupBy(
            *_PROVIDER_OFFICE_KEY,
            when(is_counted, row_type).alias("row_type"),
            when(is_overlap, client).alias("client_contact_id"),
            when(is_overlap, location).alias("direct_service_location_name"),
        )
        .agg(
            hours_or_zero(direct_subtotal).cast(HOURS).alias("direct_hours"),
            hours_or_zero(supervision_subtotal).cast(HOURS).alias("supervision_hours"),
            F.min(when(is_counted & location.isNotNull(), location_rank)).alias(
                "location_rank"
            ),
            *extra_aggs,
        )
    )


def compute_office_hours(detail: DataFrame) -> DataFrame:
    """Return hours, ``first_location`` and provider name per run, provider and raw office.

    The name comes from the provider's last row with a non-null name, regardless of office or row
    type. It is computed in the same aggregations as the hours, so the detail is scanned once.
    """
    name = display_name("direct_first_name", "direct_last_name")
    name_rank = struct(*nulls_last(*_DEDUP_KEY), name.alias("name"))
    provider_window = Window.partitionBy("direct_provider_id", "run_date")
    # Repartition so both aggregations share one shuffle. Raw rows are narrower than partial aggregates.
    detail = detail.filter("direct_provider_id IS NOT NULL").repartition(
        *_PROVIDER_OFFICE_KEY
    )
    return (
        collapse_supervisors(
            detail, F.max(when(name.isNotNull(), name_rank)).alias("name_rank")
        )
        .groupBy(*_PROVIDER_OFFICE_KEY)
        .agg(
            F.sum("direct_hours").cast(HOURS).alias("direct_hours"),
            F.sum("supervision_hours").cast(HOURS).alias("supervision_hours"),
            F.min("location_rank")["direct_service_location_name"].alias(
                "first_location"
            ),
            F.max("name_rank").alias("name_rank"),
            count("row_type").alias("parts"),
        )
        .withColumn(
            "direct_provider_name", F.max("name_rank").over(provider_window)["name"]
        )
        .filter("parts > 0 AND client_office_location_name IS NOT NULL")
        .drop("name_rank", "parts")
    )


def with_clinic(hours: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``clinic`` and ``is_relabelled`` columns to the output of ``compute_office_hours``.

    A diagnostics office is replaced by the service location, if known. Rows are not re-aggregated,
    so two offices with the same cleaned name remain separate rows.
    """
    office = clean_clinic("client_office_location_name", rules)
    service_location = blank_to_null(clean_clinic("first_location", rules))
    clinic_override = when(is_diagnostics(office), service_location)
    return hours.withColumns(
        {
            "clinic": coalesce(clinic_override, office),
            "is_relabelled": clinic_override.isNotNull(),
        }
    )


def roll_up(
    deduplicated: DataFrame,
    rules: Rules = DEFAULT_RULES,
    supervisors: DataFrame | None = None,
) -> DataFrame:
    """Compute office hours and add the clinic for each provider, excluding supervisors.

    Scans ``deduplicated`` once if its materialized ``supervisor_names`` output is passed as
    ``supervisors``, and twice otherwise.
    """
    return with_clinic(
        compute_office_hours(exclude_supervisors(deduplicated, supervisors)), rules
    )


def select_summary_columns(hours: DataFrame) -> DataFrame:
    """Select ``run_date`` and the summary schema's columns from the output of ``roll_up``."""
    return hours.select("run_date", *schemas.SUMMARY.names)


def build_provider_summary(
    detail: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return direct and supervised hours per run, provider and office, excluding supervisors."""
    deduplicated = materialize_and_clean_up(
        lambda: merge_duplicates(materialize(with_row_type(detail)))
    )
    return select_summary_columns(roll_up(deduplicated, rules))


def has_high_hours(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for summary rows whose direct hours exceed the plausibility limit."""
    return col("direct_hours") > decimal_lit(rules.high_hours_limit)


def high_hours(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return summary rows above the limit, with their ``excess_hours``. They remain in the report."""
    excess = col("direct_hours") - decimal_lit(rules.high_hours_limit)
    return (
        summary.filter(has_high_hours(rules))
        .drop("supervision_hours")
        .withColumn("excess_hours", excess.cast(HOURS))
    )
