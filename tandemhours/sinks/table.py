"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a job that fails midway
leaves nothing to read. Instead, every write here goes to a new folder::

    PATH/table_version=000007-1f3a9c20/run_date=2024-03-31/part-00000.parquet

and becomes visible only once a commit file in ``PATH/_commits`` references it. Readers use the
latest commit. Files are never moved or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tandemhours.errors import ConcurrentWriteError, MissingInputError
from tandemhours.files import Folder
from tandemhours.sinks.writing import create_empty_df, write_files

_VERSION_COLUMN = "table_version"

# Spark's placeholder for a null partition value in a path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    """Metadata for a point-in-time snapshot of a table."""

    number: int = 0
    version: str = "none"
    """The id of the write that created this commit."""
    schema: dict | None = None
    folders: dict[str, str | None] = field(default_factory=dict)
    """Maps each partition value to its folder, or to None if the partition has no files."""
    older_schemas: dict[str, dict] = field(default_factory=dict)
    """The schemas of partitions whose columns differ from those of the latest write."""
    batch_id: int = -1
    """The id of the last micro-batch written to the table."""

    def schema_of(self, *partitions: str) -> StructType:
        """Return the merged schema of the given partitions, or the latest schema if none are given."""
        schemas = [self.older_schemas.get(value, self.schema) for value in partitions]
        fields_by_name = {
            c["name"]: c
            for schema in schemas or [self.schema]
            for c in schema["fields"]
        }
        return StructType.fromJson({"fields": list(fields_by_name.values())})


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not visible to readers until it is committed."""

    table: PartitionedTable
    content: Commit
    rows_written: int

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table as it will be once this write is committed."""
        return self.table.read(partitions, self.content)

    def commit(self) -> None:
        """Commit the staged write, making it visible to readers."""
        commit_path = _get_commit_path(self.content.number)
        try:
            self.table.folder.create_text(
                commit_path, json.dumps(asdict(self.content), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.table.folder.path} has another writer"
            ) from error


class PartitionedTable:
    """A table that supports atomic partition overwrites."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by

    def last_commit(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        last_number = self.folder.last_number(_get_commit_path)
        return (
            Commit(**json.loads(self.folder.read_text(_get_commit_path(last_number))))
            if last_number
            else Commit()
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_commit().number > 0

    def partitions(self) -> list[str]:
        """Return the committed partition values as sorted strings."""
        return sorted(self.last_commit().folders)

    def read(
        self, partitions: Iterable | None = None, content: Commit | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Raise if the table or a partition is missing."""
        content = content or self.last_commit()
        if content.schema is None:
            raise MissingInputError(f"Nothing is saved in {self.folder.path}")
        requested_partitions = set(
            content.folders if partitions is None else map(partition_text, partitions)
        )
        if missing_partitions := sorted(requested_partitions - set(content.folders)):
            raise MissingInputError(
                f"{self.folder.path} has nothing for {', '.join(missing_partitions)}"
            )

        schema = content.schema_of(*sorted(requested_partitions))
        paths = [
            self.folder / name
            for name in map(content.folders.get, sorted(requested_partitions))
            if name
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return df.select(*(f"`{name}`" for name in schema.names))

    def stage(
        self,
        rows: DataFrame,
        replace: Iterable | None = None,
        *,
        drop: Iterable = (),
        batch_id: int | None = None,
        **write_options,
    ) -> StagedWrite:
        """Write ``rows`` to a new table version without committing it.

        By default the whole table is overwritten. If ``replace`` is given, only the listed partitions
        and any others in ``rows`` are overwritten. A listed partition with no rows becomes empty,
        and partitions in ``drop`` are removed. ``write_options`` are passed to ``write_files``.
        """
        last_commit = self.last_commit()
        version = f"{last_commit.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = self.folder / f"{_VERSION_COLUMN}={version}"
        metrics = write_files(rows, path, self.partition_by, **write_options)

        new_folders = dict.fromkeys(map(partition_text, replace or ()))
        for name in self._folders_of(version):
            new_folders[name.partition("/")[2].partition("=")[2]] = name
        superseded_partitions = new_folders.keys() | map(partition_text, drop)
        retained_partitions = (
            []
            if replace is None
            else sorted(last_commit.folders.keys() - superseded_partitions)
        )
        content = Commit(
            number=last_commit.number + 1,
            version=version,
            schema=rows.schema.jsonValue(),
            folders={value: last_commit.folders[value] for value in retained_partitions}
            | new_folders,
            older_schemas={
                value: schema.jsonValue()
                for value in retained_partitions
                if (schema := last_commit.schema_of(value)).names != rows.columns
            },
            batch_id=last_commit.batch_id if batch_id is None else batch_id,
        )
        return StagedWrite(self, content, metrics["rows"])

    def write(
        self, rows: DataFrame, replace: Iterable | None = None, **options
    ) -> StagedWrite:
        """Stage and commit ``rows`` in one call. See ``stage`` for the arguments."""
        staged_write = self.stage(rows, replace, **options)
        staged_write.commit()
        return staged_write

    def superseded_folders(self) -> list[str]:
        """Return folders not referenced by the latest commit, for cleanup by a retention policy."""
        live_folders = set(self.last_commit().folders.values())
        return [
            self.folder / name
            for name in self._folders_of("*")
            if name not in live_folders
        ]

    def _folders_of(self, version: str) -> list[str]:
        partition_glob = f"/{self.partition_by}=*" if self.partition_by else ""
        return self.folder.glob(f"{_VERSION_COLUMN}={version}{partition_glob}")


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:010d}.json"


def partition_text(value: object) -> str:
    """Format a date or number as it appears in a partition folder name."""
    return _NULL_PARTITION if value is None else str(value)


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Return a partition column's sorted distinct values. Collects only one row per partition."""
    distinct_rows = rows.select(col(column).cast("string")).distinct().collect()
    return sorted(partition_text(value) for (value,) in distinct_rows)
