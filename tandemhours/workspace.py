"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from tandemhours.files import Folder, TempFolder
from tandemhours.session import is_local, settings
from tandemhours.sinks.writing import CONCURRENT_WRITER_CONF

_scratch_tables: ContextVar[list[TempFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine falls back to a temporary folder that lasts as long as the process. A
    cluster has to name one, because its executors share no local disk.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tandemhours-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if given, otherwise a new unique path under the shared folder."""
    return chosen or shared_folder(spark) / f"tandemhours-output-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a folder in shared storage, deleted when the enclosing ``scratch_scope`` exits."""
    folder = TempFolder(shared_folder(spark))
    if (scratch_folders := _scratch_tables.get()) is not None:
        scratch_folders.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``partition_col`` to enable partition pruning.

    The column must hold a few distinct, simple strings. Partitions are written concurrently,
    without a sort.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    with settings(spark, CONCURRENT_WRITER_CONF):
        rows.write.partitionBy(partition_col).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path).select(*rows.columns)


def materialize_with_updates(
    rows: DataFrame, flag_col: str, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``rows``, replacing those flagged by ``flag_col`` with ``update_fn``'s output.

    A single pass writes all rows partitioned by the flag, so only the flagged rows are re-read.
    The flag column is dropped, and ``update_fn`` must preserve the other columns and their types.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    labelled_df = rows.withColumn(
        flag_col, when(col(flag_col), "aside").otherwise("final")
    )

    def read_partition(partition: str) -> DataFrame:
        stored_df = spark.read.schema(labelled_df.schema).parquet(folder.path)
        return stored_df.filter(col(flag_col) == partition).drop(flag_col)

    with settings(spark, CONCURRENT_WRITER_CONF):
        labelled_df.write.partitionBy(flag_col).parquet(folder.path)
    update_fn(read_partition("aside")).write.parquet(
        folder / f"{flag_col}=final", mode="append"
    )
    return read_partition("final")


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count, computed in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized inside the block on exit.

    Use this around work whose results are all persisted elsewhere, such as one micro-batch.
    """
    scratch_folders: list[TempFolder] = []
    token = _scratch_tables.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialize, build_fn())
