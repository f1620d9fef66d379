"""Validate billing entries and quarantine those that violate any rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tandemhours.files import Folder
from tandemhours.operators.skew import broadcast_or_salted_join
from tandemhours.sinks.table import PartitionedTable
from tandemhours.sources.tables import Tables
from tandemhours.workspace import materialize, scratch_scope

# Maps each rule to the SQL condition that violates it. A null result is not a violation.
VIOLATION_CONDITIONS = {
    "missing_client": "client_contact_id IS NULL",
    "missing_provider": "provider_contact_id IS NULL",
    "missing_start": "service_start_time IS NULL",
    "missing_end": "service_end_time IS NULL",
    "unknown_client": "is_unknown_client",
    "unknown_provider": "is_unknown_provider",
    "unknown_code": "is_unknown_code",
    "inverted": "service_end_time < service_start_time",
    "zero_length": "service_end_time = service_start_time",
    "too_long": "service_end_time - service_start_time > INTERVAL 24 HOURS",
    "entered_early": "entered_at < service_end_time",
}

# Each foreign key as (entry column, referenced table, referenced column).
_FOREIGN_KEYS = {
    "client": ("client_contact_id", "therapy_clients", "client_id"),
    "provider": ("provider_contact_id", "contacts", "contact_id"),
    "code": ("service_code_id", "service_codes", "service_code_id"),
}


def with_rule_violations(tables: Tables) -> DataFrame:
    """Return the billing entries with a ``broken_rules`` array listing the rules each violates.

    The entries are read once, so all checks see the same snapshot even on a live database. Foreign
    keys are checked on the distinct ids, and only the few unknown ids are joined back.
    """
    flagged_entries = entries = materialize(tables["billing_entries"])
    for name, (column, ref_table, ref_column) in _FOREIGN_KEYS.items():
        known_ids = tables[ref_table].selectExpr(f"{ref_column} AS {column}")
        unknown_ids = (
            entries.select(column)
            .dropna()
            .distinct()
            .join(known_ids, column, "left_anti")
        )
        flagged_ids = materialize(unknown_ids).withColumn(
            f"is_unknown_{name}", lit(True)
        )
        flagged_entries = broadcast_or_salted_join(
            flagged_entries, flagged_ids, column, "billing_entry_id", "left", entries
        )
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in VIOLATION_CONDITIONS.items()
    )
    return flagged_entries.selectExpr(
        *entries.columns, f"array_compact(array({violation_exprs})) AS broken_rules"
    )


class EntryValidator:
    """Splits billing entries into valid and quarantined partitions, saved in a single write."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._screened = PartitionedTable(spark, folder / "screened_entries", "verdict")
        self.rule_counts = PartitionedTable(spark, folder / "broken_rule_counts")

    def run(self, tables: Tables) -> DataFrame:
        """Validate and save all entries, and return one row per entry and violated rule."""
        verdict = expr("IF(size(broken_rules) = 0, 'sound', 'quarantined')")
        with scratch_scope():
            validated = with_rule_violations(tables).withColumn("verdict", verdict)
            staged_entries = self._screened.stage(validated, ["sound", "quarantined"])
        quarantined = staged_entries.read(["quarantined"])
        violations = quarantined.selectExpr(
            "billing_entry_id", "explode(broken_rules) AS broken_rule"
        )
        counts = violations.groupBy("broken_rule").agg(count("*").alias("entry_count"))
        for staged_write in (staged_entries, self.rule_counts.stage(counts)):
            staged_write.commit()
        return violations

    def sound(self) -> DataFrame:
        """Return the entries that passed validation."""
        return self._screened.read(["sound"]).drop("verdict", "broken_rules")

    def quarantine(self) -> DataFrame:
        """Return the entries that failed validation, with their ``broken_rules``."""
        return self._screened.read(["quarantined"]).drop("verdict")
