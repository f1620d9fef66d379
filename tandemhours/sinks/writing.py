"""Write DataFrames to a new directory, optionally sorted, and collect metrics during the write."""

import io
from collections.abc import Mapping, Sequence
from csv import writer as csv_writer

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tandemhours.files import Folder
from tandemhours.functions.columns import ColumnOrName
from tandemhours.sources import csv_files

# Number of output partitions a task writes concurrently before falling back to sorting its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


def write_files(
    rows: DataFrame,
    path: str,
    folder_by: str | None = None,
    *,
    csv: bool = False,
    order: Sequence[ColumnOrName] = (),
    task: Column | None = None,
    tasks: int | None = None,
    measure: Sequence[Column] = (),
    options: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Write Parquet or CSV, and return the row count (``rows``) and the aggregates in ``measure``.

    With ``order``, reading a directory's files in name order yields sorted rows. Rows are range
    partitioned by sampling, unless ``task`` assigns each a partition ID out of ``tasks``. That ID
    must be non-decreasing in sort order within a directory. ``options`` are passed to the writer.
    """
    partition_cols = [folder_by] if folder_by else []
    if task is not None:
        # The cost of small pages is per file, not per byte, so avoid coalescing them into one task.
        rows = rows.repartitionById(tasks, task)
    elif order:
        rows = rows.repartitionByRange(*partition_cols, *order)
    # Observe after the range shuffle, whose sampling pass would otherwise count each row twice.
    observation = Observation()
    rows = rows.observe(observation, count("*").alias("rows"), *measure)
    if order:
        rows = rows.sortWithinPartitions(*partition_cols, *order)
    writer = rows.write.partitionBy(*partition_cols).options(**(options or {}))
    if csv:
        writer.options(**csv_files.WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return observation.get


def write_header(columns: Sequence[str], root: Folder, name: str) -> None:
    """Write a header-only CSV file, to distinguish an empty run from a missing one."""
    buffer = io.StringIO()
    csv_writer(buffer, lineterminator="\n").writerow(columns)
    root.create_text(f"{name}/part-00000.csv", buffer.getvalue())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without requiring Python workers on the executors."""
    return spark.range(0).select(
        *(lit(None).cast(c.dataType).alias(c.name) for c in schema)
    )
