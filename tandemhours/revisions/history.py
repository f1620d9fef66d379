"""Version history (SCD Type 2) of billing entries, and restatements of closed months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, isnotnull

from tandemhours.functions.clock import month_of
from tandemhours.functions.columns import sum_where
from tandemhours.operators.ordered import lead, running_sum, scan_groups
from tandemhours.plans.entries import entry_minutes, with_role
from tandemhours.revisions.current import ENTRY_ID_COLUMN, IS_DELETE
from tandemhours.rules import DEFAULT_RULES, DIRECT, Rules
from tandemhours.schemas import ENTRY_CONTENT_COLUMNS


def entry_versions(entries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build one row per entry version, valid from its event time until the entry's next event.

    The original entry always sorts first. A delete closes a version without opening a new one.
    """
    initial_events = entries.selectExpr(
        ENTRY_ID_COLUMN,
        *ENTRY_CONTENT_COLUMNS,
        "entered_at AS valid_from",
        "1 AS starts_version",
    )
    revision_events = revisions.distinct().selectExpr(
        ENTRY_ID_COLUMN,
        *ENTRY_CONTENT_COLUMNS,
        "revised_at AS valid_from",
        f"IF({IS_DELETE}, 0, 1) AS starts_version",
        "revision_id",
    )
    events = scan_groups(
        initial_events.unionByName(revision_events, allowMissingColumns=True),
        keys=[ENTRY_ID_COLUMN],
        order=[isnotnull("revision_id"), "valid_from", "revision_id"],
        scans={
            "version_no": running_sum("starts_version"),
            "valid_to": lead("valid_from"),
        },
        census=revisions,
    )
    return events.filter("starts_version = 1").selectExpr(
        ENTRY_ID_COLUMN,
        "version_no",
        *ENTRY_CONTENT_COLUMNS,
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def compute_restatements(
    versions: DataFrame, codes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each provider's monthly direct minutes as of month close with the current values.

    Each version is checked against the close of its own month, so one pass covers all months.
    """
    month = month_of("service_end_time")
    month_close = add_months(month, 1).cast("timestamp_ntz")
    is_current = col("is_current")
    is_valid_at_close = (col("valid_from") < month_close) & (
        is_current | (col("valid_to") >= month_close)
    )
    return (
        with_role(versions, codes, [DIRECT], rules)
        .dropna(
            subset=["provider_contact_id", "service_start_time", "service_end_time"]
        )
        .filter(is_valid_at_close | is_current)
        .groupBy(month.alias("month_start"), "provider_contact_id")
        .agg(
            sum_where(is_valid_at_close, entry_minutes()).alias("closed_minutes"),
            sum_where(is_current, entry_minutes()).alias("final_minutes"),
        )
        .withColumn("restated_minutes", expr("final_minutes - closed_minutes"))
    )
