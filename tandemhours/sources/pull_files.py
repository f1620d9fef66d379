"""Parse a directory of raw detail pulls: possibly malformed CSV files named ``detail_DATE*.csv``.

The files are read as a DataFrame of numbered lines, so that malformed lines can be rejected
individually and a large file can be split across many tasks.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    substring,
    transform,
    url_decode,
    when,
)

from tandemhours import schemas
from tandemhours.errors import MissingInputError
from tandemhours.files import Folder
from tandemhours.operators.ordered import row_number, scan_groups
from tandemhours.periods import as_date
from tandemhours.plans.runs import build_run_calendar
from tandemhours.workspace import materialize

_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PULL_NAME_PATTERN = rf"(?s)\Adetail_({_ISO_DATE_PATTERN}).*\.csv\z"

# Spark's CSV parser silently repairs broken quoting, so lines are validated against the grammar.
# Possessive quantifiers keep matching linear in the length of the line.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted numeric formats. The capture group is the part to cast.
_NUMBER_PATTERNS = {
    schemas.ID: r"\A([0-9]+)(?:\.0)?\z",
    schemas.HOURS: r"\A(-?[0-9]+(?:\.[0-9]{1,2})?)\z",
}

_ACCEPTED_HEADERS = (schemas.DETAIL.names, schemas.DETAIL.names[:-1])


@dataclass(frozen=True)
class ParsedPulls:
    """The result of parsing a directory of pulls."""

    rows: DataFrame
    """Accepted lines: ``file_name``, ``line_no``, ``run_date`` and the detail columns."""
    rejected: DataFrame
    """Rejected lines with a ``reason``. A rejected file is represented by its first line."""
    files: DataFrame
    """All files: ``file_name``, ``run_date``, ``is_accepted`` and ``has_row_type``."""


def _decode_file_name(encoded_name: Column) -> Column:
    """Decode a URI-encoded file name, preserving plus signs instead of treating them as spaces."""
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as ``file_name``, ``line_no`` and ``line_text``."""
    if not Folder(spark, path).exists():
        raise MissingInputError(f"No folder {path}")
    # Spark splits a large file into blocks and reads each block sequentially.
    lines = materialize(
        spark.read.text(path).select(
            _decode_file_name(col("_metadata.file_name")),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    numbered_df = scan_groups(
        lines, ["file_name"], ["block", "place"], {"line_no": row_number()}
    )
    return numbered_df.select(*schemas.PULL_LINES.names)


def extract_file_date() -> Column:
    """Extract the first date-like substring of a CSV ``file_name``. It may not be a valid date."""
    file_name = col("file_name")
    return when(
        file_name.endswith(".csv"), regexp_substr(file_name, lit(_ISO_DATE_PATTERN))
    )


def get_latest_pull_date(files: DataFrame) -> date | None:
    """Return the latest date across CSV file names, using the first in each, or None if none."""
    (latest,) = files.agg(F.max(extract_file_date())).first()
    return None if latest is None else as_date(latest)


def build_pull_calendar(files: DataFrame) -> DataFrame:
    """Count CSV files per pull date, add the days since the previous pull, and flag the newest.

    Files without a valid date in their name are grouped into one row with a null ``pull_date``.
    """
    daily_counts = (
        files.filter(col("file_name").endswith(".csv"))
        .groupBy(extract_file_date().try_cast("date").alias("run_date"))
        .agg(count_distinct("file_name").alias("file_count"))
    )
    return daily_counts.join(
        broadcast(build_run_calendar(daily_counts)), "run_date", "left"
    ).selectExpr(
        "run_date AS pull_date",
        "file_count",
        "bigint(datediff(run_date, previous_run_date)) AS days_since_previous",
        "run_date IS NOT NULL AND next_run_date IS NULL AS is_newest",
    )


def parse_pulls(lines: DataFrame) -> ParsedPulls:
    """Validate each file's name and header, then parse and validate its lines."""
    files = _validate_files(lines)
    valid_files = files.filter("reason IS NULL").select(
        "file_name", "run_date", "field_count"
    )
    records = lines.filter("line_no > 1 AND line_text != ''").join(
        valid_files, "file_name"
    )
    validated_df = materialize(_validate_records(records))
    rejection_cols = [*schemas.PULL_LINES.names, "run_date", "reason"]
    return ParsedPulls(
        rows=validated_df.filter("reason IS NULL").select(
            "file_name", "line_no", "run_date", *schemas.DETAIL.names
        ),
        rejected=files.select(*rejection_cols)
        .unionByName(validated_df.select(*rejection_cols))
        .filter("reason IS NOT NULL"),
        files=files.selectExpr(
            "file_name",
            "run_date",
            "reason IS NULL AS is_accepted",
            f"field_count = {len(schemas.DETAIL)} AS has_row_type",
        ),
    )


def _validate_files(lines: DataFrame) -> DataFrame:
    header = col("line_text")
    field_counts = [
        when(header == ",".join(names), len(names)) for names in _ACCEPTED_HEADERS
    ]
    reason = when(isnull("run_date"), "file_name").when(isnull("field_count"), "header")
    return (
        lines.filter("line_no = 1")
        .withColumn(
            "run_date",
            regexp_extract("file_name", _PULL_NAME_PATTERN, 1).try_cast("date"),
        )
        .withColumn("field_count", coalesce(*field_counts))
        .withColumn("reason", reason)
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Add the typed columns and a rejection ``reason``. Only rejected lines keep their raw text."""
    line = col("line_text")
    typed_cols, has_invalid_number = {}, lit(False)
    for index, field in enumerate(schemas.DETAIL):
        value = raw_value = nullif(get("fields", index), lit(""))
        if pattern := _NUMBER_PATTERNS.get(field.dataType):
            value = regexp_extract(raw_value, pattern, 1).try_cast(field.dataType)
            has_invalid_number |= raw_value.isNotNull() & value.isNull()
        typed_cols[field.name] = value
    reason = (
        when(line.contains('"') & ~line.rlike(_RECORD_PATTERN), "quoting")
        .when(size("fields") != col("field_count"), "field_count")
        .when(has_invalid_number, "number")
    )
    return (
        records.withColumn("fields", _split_fields(line))
        .withColumns({**typed_cols, "reason": reason})
        .withColumn("line_text", when(isnotnull("reason"), line))
        .drop("fields", "field_count")
    )


def _split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted fields. Most have no quotes and use a plain split."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
