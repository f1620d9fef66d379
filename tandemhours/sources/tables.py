"""Load source tables from a directory or database and validate them against their schemas."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from string import ascii_uppercase

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, IntegralType, StructType

from tandemhours import schemas
from tandemhours.errors import MissingInputError, SchemaError
from tandemhours.files import Folder

Tables = Mapping[str, DataFrame]
"""DataFrames keyed by table name. A plain dict is sufficient."""


class ValidatedTables(Tables):
    """Loads each table lazily and conforms it to the declared column names and types.

    Undeclared columns are dropped, except for those in ``keep``.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], keep: Sequence[str] = ()
    ):
        self._open_table = load_table
        self._keep = keep
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = schemas.TABLE_SCHEMAS[name]
            df = self._open_table(name)
            extra_cols = (column for column in self._keep if column in df.columns)
            self._opened[name] = df.selectExpr(
                *_build_select_exprs(df, schema, name), *extra_cols
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.TABLE_SCHEMAS)


def load_parquet_tables(spark: SparkSession, path: str) -> Tables:
    """Load tables from ``path``, which holds one ``NAME.parquet`` file or directory per table."""
    folder = Folder(spark, path)

    def load_table(name: str) -> DataFrame:
        if not folder.exists(f"{name}.parquet"):
            raise MissingInputError(f"No table {name} in {path}")
        return spark.read.parquet(folder / f"{name}.parquet")

    return ValidatedTables(load_table)


@dataclass(frozen=True)
class Database:
    """A JDBC source. The URL and credentials are omitted from ``repr`` to keep them out of logs."""

    url: str = field(repr=False)
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    """Per-table overrides: the name in the database, or a parenthesized subquery with an alias."""
    connections: int = 8

    @classmethod
    def from_environment(cls, **kwargs) -> Database:
        """Read URL and credentials from ``TANDEMHOURS_JDBC_URL``, ``_USER`` and ``_PASSWORD``."""
        url = os.environ.get("TANDEMHOURS_JDBC_URL")
        if not url:
            raise MissingInputError("Set TANDEMHOURS_JDBC_URL to read from a database")
        env_vars = {
            "user": "TANDEMHOURS_JDBC_USER",
            "password": "TANDEMHOURS_JDBC_PASSWORD",
        }
        credentials = {
            option: os.environ[name]
            for option, name in env_vars.items()
            if name in os.environ
        }
        return cls(url, credentials, **kwargs)

    def tables(self, spark: SparkSession) -> Tables:
        """Return the database's tables. Filters are pushed down; joins and aggregations are not."""
        return ValidatedTables(lambda name: self._open(spark, name))

    def _open(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table over parallel connections, range partitioned on its first column."""
        relation = self.relations.get(name, name)
        unpartitioned_df = self._reader(spark).option("dbtable", relation).load()
        partition_col = find_column(
            unpartitioned_df.columns, schemas.TABLE_SCHEMAS[name].names[0]
        )
        if partition_col is None:
            return unpartitioned_df
        if not isinstance(
            unpartitioned_df.schema[partition_col].dataType, IntegralType
        ):
            predicates = _build_text_range_predicates(
                f'"{partition_col}"', self.connections
            )
            return self._reader(spark).jdbc(
                self.url, relation, predicates=predicates, properties={}
            )
        bounds_query = f'SELECT MIN("{partition_col}") AS least_id, MAX("{partition_col}") AS greatest_id FROM {relation}'
        lower_bound, upper_bound = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if lower_bound == upper_bound:
            return unpartitioned_df
        return self._reader(spark).load(
            dbtable=relation,
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, fetchsize=10_000, **self.login
        )


def _build_text_range_predicates(column: str, count: int) -> list[str]:
    """Build disjoint SQL predicates covering all strings and null, split at uppercase letters."""
    bounds = sorted(
        {ascii_uppercase[n * len(ascii_uppercase) // count] for n in range(count)}
    )[1:]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = (
        f"{column} >= '{low}' AND {column} < '{high}'" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < '{bounds[0]}' OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= '{bounds[-1]}'",
    ]


def find_column(columns: Iterable[str], name: str) -> str | None:
    """Find a column by name, ignoring case and underscores: ``ClientId`` matches ``client_id``."""

    def normalize(text: str) -> str:
        return text.replace("_", "").lower()

    return next(
        (column for column in columns if normalize(column) == normalize(name)), None
    )


def _build_select_exprs(df: DataFrame, schema: StructType, name: str) -> list[str]:
    """Build a cast for each schema field. Raise on a missing required column or a type mismatch."""
    select_exprs = []
    for schema_field in schema:
        column = find_column(df.columns, schema_field.name)
        if column is None and schema_field.name in schemas.OPTIONAL_COLUMNS:
            continue
        if column is None:
            raise SchemaError(f"{name} has no column {schema_field.name}")
        actual = df.schema[column].dataType
        expected = schema_field.dataType
        if not _is_compatible_type(actual, expected):
            raise SchemaError(
                f"{name}.{schema_field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
        select_exprs.append(
            f"CAST(`{column}` AS {expected.simpleString()}) AS {schema_field.name}"
        )
    return select_exprs


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (
        expected == schemas.ID and isinstance(actual, IntegralType)
    )
