"""The CSV dialect shared by all output files, and a strict reader for such a file or directory."""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_replace
from pyspark.sql.types import DataType, StructType

from tandemhours import schemas
from tandemhours.errors import MissingInputError, SchemaError
from tandemhours.files import Folder
from tandemhours.sources.tables import find_column

# RFC 4180: a header row, embedded quotes escaped by doubling, and whitespace preserved.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Defaults to the NUL character, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

WRITE_OPTIONS = {**_DIALECT_OPTIONS, "lineSep": "\n"}

# Null is written as an empty field and the empty string as "". Spark reads both as null by
# default, so set nullValue to a sentinel that never occurs in the data.
LOSSLESS_READ_OPTIONS = {
    **_STRICT_READ_OPTIONS,
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read CSV with a header and cast it to ``schema``. Any malformed line fails the job.

    Columns are matched by name, and those in ``optional`` may be missing. Columns not in the
    schema are appended as strings. Only empty fields are read as null.
    """
    if not Folder(spark, path).exists():
        raise MissingInputError(f"No file or folder {path}")
    raw_df = spark.read.options(**_STRICT_READ_OPTIONS).csv(path)
    typed_cols = {}
    for field in schema:
        column = find_column(raw_df.columns, field.name)
        if column is not None:
            typed_cols[column] = _cast_text(raw_df[column], field.dataType).alias(
                field.name
            )
        elif field.name not in optional:
            raise SchemaError(f"{path} has no column {field.name}")
    extra_cols = [
        f"`{column}`" for column in raw_df.columns if column not in typed_cols
    ]
    return raw_df.select(*typed_cols.values(), *extra_cols)


def _cast_text(text: Column, data_type: DataType) -> Column:
    if data_type == schemas.ID:
        # Tools that store nullable IDs as floats write 123 as 123.0.
        text = regexp_replace(text, r"\.0\z", "")
    return text.cast(data_type)


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the behavior of jobs that read CSV input."""
    string_cols = [field.name for field in df.schema if field.dataType == schemas.TEXT]
    return df.withColumns({name: nullif(name, lit("")) for name in string_cols})
