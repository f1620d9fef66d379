"""Test data builders. All people and places are fictional."""

from datetime import date, datetime, time
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tandemhours import schemas
from tandemhours.plans.report import build_compliance_report

CODES = [(1, "97153"), (2, "97155"), (3, "BACB Supervision Meeting without client")]

CLIENTS = [
    (1, "Client 1", "North Clinic"),
    (2, "Client 2", "South Clinic"),
    (3, "Client 3", "Diagnostics"),
    (4, "Client 4", None),
    (5, "Client 5", "ORGANIZATION: North"),
]

CONTACTS = [(n, f"First{n}", f"Last{n}") for n in range(1, 10)]

POSITIONS = {
    1: ["RBT"],
    2: [None],
    4: ["RBT", "BCBA"],
    5: ["RBT", "RBT"],
    6: ["BCBA"],
    7: ["RBT"],
    8: ["BCBA"],
    9: ["Board Certified Behavior Analyst"],
}
EMPLOYEES = [
    (f"First{n}", f"Last{n}", title)
    for n, titles in POSITIONS.items()
    for title in titles
]


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples. Hours may be given as plain numbers."""
    records = [
        {
            field.name: (
                Decimal(str(x))
                if field.dataType == schemas.HOURS and x is not None
                else x
            )
            for field, x in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples and a ``StructType`` or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO timestamp, or a time of day with the date defaulting to 2024-01-10."""
    if text is None or "-" in text:
        return text and datetime.fromisoformat(text)
    return datetime.combine(datetime(2024, 1, 10), time.fromisoformat(text))


def _make_entry_builder(service_code_id: int):
    def build_entry(
        provider, start, end, client=1, location="Home", entered=None
    ) -> tuple:
        return (
            client,
            provider,
            service_code_id,
            parse_timestamp(start),
            parse_timestamp(end),
            location,
            parse_timestamp(entered or end or start),
        )

    return build_entry


direct = _make_entry_builder(1)
supervision = _make_entry_builder(2)
meeting = _make_entry_builder(3)


def make_revision(
    revision_id: int, entry_id: int, revised_at: str, entry: tuple | None
) -> tuple:
    """Build an update revision with the values of ``entry``, or a delete if it is None."""
    change_type, values = ("update", entry[:6]) if entry else ("delete", [None] * 6)
    return revision_id, entry_id, parse_timestamp(revised_at), change_type, *values


def numbered(entries: list[tuple], first_id: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each entry."""
    return [
        (entry_id, *entry) for entry_id, entry in enumerate(entries, start=first_id)
    ]


def make_clinic_tables(
    spark: SparkSession, entries: list[tuple]
) -> dict[str, DataFrame]:
    """Build the five source tables for a small clinic with the given billing entries."""
    table_rows = [numbered(entries), CODES, CLIENTS, CONTACTS, EMPLOYEES]
    return {
        name: make_df(spark, rows, schemas.TABLE_SCHEMAS[name])
        for name, rows in zip(schemas.REPORT_SOURCE_TABLES, table_rows, strict=True)
    }


def make_report_df(
    spark: SparkSession, run_date: date, clinics: list[str | None]
) -> DataFrame:
    """Build a report with one row per clinic name and decreasing supervision hours."""
    summary_rows = [
        (run_date, clinic, n, "A B", 100, 99 - n) for n, clinic in enumerate(clinics)
    ]
    return build_compliance_report(
        make_df(spark, summary_rows, schemas.with_run_date_field(schemas.SUMMARY)),
        make_df(spark, [], schemas.with_run_date_field(schemas.MEETINGS)),
    )
