"""Validate saved detail rows against the invariants that the extract guarantees.

The transform silently drops or misattributes the hours of invalid rows, so this check lists them
before they surface as discrepancies in a report.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from tandemhours import schemas
from tandemhours.files import Folder
from tandemhours.operators.skew import broadcast_or_salted_join
from tandemhours.rules import DIRECT_ONLY_ROW, OVERLAP_ROW, SUPERVISION_ONLY_ROW
from tandemhours.sinks.table import PartitionedTable, get_partition_values
from tandemhours.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Constraints on the hours columns for each row type.
_VALID_HOURS_CONDITIONS = {
    DIRECT_ONLY_ROW: "direct_hours > 0 AND supervision_hours = 0",
    OVERLAP_ROW: "direct_hours > 0 AND supervision_hours = direct_hours",
    SUPERVISION_ONLY_ROW: "direct_hours = 0 AND supervision_hours > 0",
}
_KNOWN_TYPES = ", ".join(f"'{row_type}'" for row_type in _VALID_HOURS_CONDITIONS)
_HAS_INVALID_HOURS = " OR ".join(
    f"row_type = '{row_type}' AND NOT ({condition})"
    for row_type, condition in _VALID_HOURS_CONDITIONS.items()
)
_HAS_NULL_HOURS = "direct_hours IS NULL OR supervision_hours IS NULL"
_IS_DIRECT = f"row_type IN ('{DIRECT_ONLY_ROW}', '{OVERLAP_ROW}')"

# The violation predicate for each rule. A predicate that evaluates to null is not a violation.
VIOLATION_CONDITIONS = {
    "unknown_type": f"row_type IS NULL OR row_type NOT IN ({_KNOWN_TYPES})",
    "missing_client": "client_contact_id IS NULL",
    "missing_office": "client_office_location_name IS NULL",
    "missing_hours": _HAS_NULL_HOURS,
    "several_names": "has_several_names AND isnotnull(direct_first_name || direct_last_name)",
    "missing_provider": f"{_IS_DIRECT} AND direct_provider_id IS NULL",
    "missing_location": f"{_IS_DIRECT} AND direct_service_location_name IS NULL",
    "wrong_hours": f"NOT ({_HAS_NULL_HOURS}) AND ({_HAS_INVALID_HOURS})",
}


def find_pull_violations(detail: DataFrame) -> DataFrame:
    """Return one row per detail row and ``broken_rule``. Duplicate rows are preserved.

    Providers with multiple names in a run are found by aggregation, and only that small set is
    joined back, so the rows of a skewed provider stay distributed across tasks.
    """
    columns = schemas.with_run_date_field(schemas.DETAIL).names
    name = struct("direct_first_name", "direct_last_name")
    keyed = detail.select(
        *columns,
        struct("run_date", "direct_provider_id").alias("provider"),
        xxhash64(*columns).alias("content"),
    )
    ambiguous_providers = materialize(
        keyed.dropna(
            subset=["direct_provider_id", "direct_first_name", "direct_last_name"]
        )
        .groupBy("provider")
        .agg((F.min(name) != F.max(name)).alias("has_several_names"))
        .filter("has_several_names")
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in VIOLATION_CONDITIONS.items()
    )
    flagged = broadcast_or_salted_join(
        keyed, ambiguous_providers, "provider", "content", "left"
    )
    findings = flagged.selectExpr(
        *columns, f"explode(array({violations_sql})) AS broken_rule"
    )
    return findings.filter("broken_rule IS NOT NULL")


class PullValidationResult:
    """Validation findings for saved detail, partitioned by run date, and PII-free counts per rule."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self.findings = PartitionedTable(spark, folder / "pull_findings", "run_date")
        self.rule_counts = PartitionedTable(
            spark, folder / "pull_rule_counts", "run_date"
        )

    def run(
        self, detail: DataFrame, run_dates: Sequence[date | str] | None = None
    ) -> DataFrame:
        """Validate the given runs (by default, all in ``detail``) and return their saved findings.

        The partitions for these runs are overwritten, so fixing a pull clears its old findings.
        Findings are only warnings: they do not fail the job or modify the pulls.
        """
        if run_dates is None:
            run_dates = get_partition_values(detail, "run_date")
        with scratch_scope():
            staged_findings = self.findings.stage(
                find_pull_violations(detail), run_dates
            )
        counts = (
            staged_findings.read(run_dates).groupBy("run_date", "broken_rule").count()
        )
        staged_counts = self.rule_counts.stage(
            counts.withColumnRenamed("count", "row_count"), run_dates
        )
        for staged_write in staged_findings, staged_counts:
            staged_write.commit()
        if staged_findings.rows_written:
            log.warning(
                "The saved detail breaks a rule %d times", staged_findings.rows_written
            )
        return self.findings.read(run_dates)
