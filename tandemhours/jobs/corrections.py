"""Diff a republished report against an earlier version that clinics may already have acted on."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from tandemhours.schemas import TOTAL_HOURS
from tandemhours.sinks.sheets import Sheets

_KEY_COLUMNS = ["run_date", "clinic", "direct_provider_id"]
_METRIC_COLUMNS = ["direct_hours", "total_supervision_hours", "percent_band"]


def find_corrections(
    sheets: Sheets, run_date: date, since: int | None = None
) -> DataFrame:
    """Compare an earlier publication of ``run_date`` with the latest one using ``diff_sheets``.

    ``since`` is the baseline publication's number in the catalog. It defaults to the first with the
    same run date and period, so a date published only once has no changes. The baseline is rejected
    if its run date or period differs (a quarterly report does not correct a monthly one). Both
    publications must have complete files.
    """
    latest = sheets.manifests.of(run_date)
    if since is None:
        since = sheets.manifests.first_like(latest)
    baseline = sheets.manifests.numbered(since)
    if (baseline.run_date, baseline.period) != (latest.run_date, latest.period):
        raise ValueError(
            f"Publication {since} is of another day or period than that of {run_date}"
        )
    return diff_sheets(sheets.read_whole(baseline), sheets.read_whole(latest))


def diff_sheets(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return the providers ``added``, ``removed`` or ``changed`` in each clinic's sheet.

    Each metric has an ``earlier_`` column with its previous value. If a provider has several rows
    in a clinic, hours are summed and the band comes from the row with the lowest supervision
    percentage. ``clinic`` is null for flat sheets. Changes to name or position alone are ignored.
    """
    is_later = col("is_later")
    metric_aggs = (
        _sum_metric(metric, side_filter).alias(f"{prefix}{metric}")
        for metric in _METRIC_COLUMNS
        for prefix, side_filter in (("earlier_", ~is_later), ("", is_later))
    )
    change_kind = (
        when(F.min(is_later), "added")
        .when(~F.max(is_later), "removed")
        .otherwise("changed")
    )
    latest_name = F.max(struct(is_later, "direct_provider_name"))[
        "direct_provider_name"
    ]
    is_unchanged = " AND ".join(
        f"earlier_{metric} <=> {metric}" for metric in _METRIC_COLUMNS
    )
    return (
        _tag_diff_side(earlier, is_later=False)
        .union(_tag_diff_side(later, is_later=True))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            latest_name.alias("direct_provider_name"),
            change_kind.alias("change_kind"),
            *metric_aggs,
        )
        .filter(f"change_kind != 'changed' OR NOT ({is_unchanged})")
    )


def _tag_diff_side(df: DataFrame, is_later: bool) -> DataFrame:
    if "clinic" not in df.columns:
        df = df.withColumn("clinic", lit(None).cast("string"))
    columns = (
        *_KEY_COLUMNS,
        "direct_provider_name",
        "total_supervision_percent",
        *_METRIC_COLUMNS,
    )
    return df.select(*columns, lit(is_later).alias("is_later"))


def _sum_metric(metric: str, side_filter: Column) -> Column:
    if metric == "percent_band":
        return min_by(metric, when(side_filter, col("total_supervision_percent")))
    return F.sum(when(side_filter, col(metric))).cast(TOTAL_HOURS)
