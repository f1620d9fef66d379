"""Catalog of the reports published to an output folder and their reporting periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from tandemhours.functions.columns import coalesce_zero
from tandemhours.plans.report import TOTAL_HOURS_COLUMNS
from tandemhours.schemas import TOTAL_HOURS
from tandemhours.sinks.sheets import Sheets


def list_reports(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per publication and clinic, with its period (e.g. quarter or month to date).

    ``run_no`` is the publication's sequence number, and ``window_end`` is exclusive. ``shelf`` is
    the status: ``replaced`` if the run date was republished, ``current`` for the latest run date,
    and ``archived`` otherwise. An empty report has one row with a null clinic and zero totals.

    Reads only manifests and clinic totals, and writes nothing. Works on shared folders as well as
    the main output folder.
    """
    sheets = Sheets(spark, path)
    history = sheets.manifests.history()
    # Small enough to broadcast: one row per calendar day.
    latest_per_date = history.groupBy("run_date").agg(F.max("number").alias("standing"))
    status = (
        when(col("number") < col("standing"), "replaced")
        .when(col("run_date") == max(sheets.dates(), default=None), "current")
        .otherwise("archived")
    )
    return (
        history.join(broadcast(latest_per_date), "run_date")
        .join(sheets.totals().drop("run_date"), "edition", "left")
        .select(
            col("number").alias("run_no"),
            "run_date",
            "period_kind",
            "window_start",
            "window_end",
            status.alias("shelf"),
            "clinic",
            coalesce_zero("row_count").alias("row_count"),
            *(
                coalesce_zero(name).cast(TOTAL_HOURS).alias(name)
                for name in TOTAL_HOURS_COLUMNS
            ),
        )
    )
