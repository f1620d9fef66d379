"""Base classes for streaming jobs: inbox reading, checkpointing and replay of a stored table."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tandemhours import schemas
from tandemhours.files import Folder
from tandemhours.functions.clock import to_minute_index
from tandemhours.rules import DEFAULT_RULES, Rules
from tandemhours.session import get_shuffle_partitions, clone_session
from tandemhours.sources.tables import Tables
from tandemhours.streaming.busy_clients import SkewedClients, find_skewed_clients
from tandemhours.streaming.deliveries import DeliveryStore, DeliveryMetadata
from tandemhours.streaming.timeliness import is_expired
from tandemhours.workspace import scratch_scope

log = logging.getLogger(__name__)

# A replay knows its row count up front, and uses at most one state partition per this many rows.
REPLAYED_ROWS_PER_PARTITION = 10_000


class StreamJob(ABC):
    """A streaming job that reads incoming Parquet files and stores its results under ``path``.

    Checkpoints are stored there too. Restarting with the same path resumes where the job stopped,
    without losing or duplicating rows.
    """

    schema: StructType = schemas.BILLING_ENTRIES
    """The declared schema of the input files."""

    arrival: str = "entered_at"
    """The column that defines arrival order: a later delivery contains no earlier rows."""

    needs_order: bool = False
    """Whether micro-batches must also be processed in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.tables = tables
        self.rules = rules
        self.deliveries = DeliveryStore(spark, self.folder / "deliveries")

    @abstractmethod
    def writers(self, arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results the job has stored so far."""

    def run(
        self, inbox: str, every: timedelta | None = None, max_files: int | None = None
    ) -> list[StreamingQuery]:
        """Process the new files in the inbox, and return the terminated queries.

        With ``every``, poll indefinitely, sleeping that long between runs. ``max_files`` limits a
        micro-batch to roughly that many files' worth of rows, and does not affect the result.
        """
        while True:
            if self.needs_order:
                queries = self._work_off_in_order(inbox, max_files)
            else:
                queries = self._work_off(self.spark, inbox, max_files)
            if every is None:
                return queries
            time.sleep(every.total_seconds())

    def replay(self, history: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay a stored table through the job in arrival order, and return the result.

        The table is split into batches of similar size. The job resumes for each batch and stops
        after it, as it would on a schedule. Replaying into the same directory is idempotent.
        """
        num_partitions = ceil(max(history.count(), 1) / REPLAYED_ROWS_PER_PARTITION)
        conf = {
            "spark.sql.shuffle.partitions": str(
                min(num_partitions, get_shuffle_partitions(self.spark))
            )
        }
        if not self.deliveries.last().number:
            self._deliver(history, num_batches)
        self._work_off_slices(clone_session(self.spark, conf))
        return self.result()

    def append_to(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends each row exactly once to the Parquet directory ``name``."""
        return df.writeStream.format("parquet").option("path", self.folder / name)

    def appended(self, name: str) -> DataFrame:
        """Read the rows that ``append_to`` has committed to a directory."""
        return self.spark.read.parquet(self.folder / name)

    def _too_late(self, previous: DeliveryMetadata) -> Column:
        """Return a predicate for rows too late to process after the ``previous`` delivery."""
        return lit(False)

    def _busy_clients(self, df: DataFrame, previous: DeliveryMetadata) -> SkewedClients:
        """Return the skewed clients whose state must be salted, including those found in ``df``."""
        return {}

    def _deliver(self, df: DataFrame, num_slices: int, batch_id: int = -1) -> None:
        arrival = col(self.arrival)
        previous = self.deliveries.last()
        if self.schema[self.arrival].dataType == schemas.TIME:
            arrival = to_minute_index(arrival)
        metadata = {
            "batch_id": batch_id,
            "busy_clients": self._busy_clients(df, previous),
        }
        delivery = self.deliveries.add(
            df, arrival, num_slices, self._too_late(previous), **metadata
        )
        if delivery.set_aside:
            log.warning(
                "%d rows came out of order and were set aside", delivery.set_aside
            )

    def _work_off_in_order(
        self, inbox: str, max_files: int | None
    ) -> list[StreamingQuery]:
        """Stage all new files as one delivery, then process it slice by slice."""

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A batch staged just before a stop is retried on restart, and must not be staged twice.
            if batch_id > self.deliveries.last().batch_id:
                num_slices = (
                    batch_df.select("file").distinct().count() / max_files
                    if max_files
                    else 1
                )
                self._deliver(batch_df.drop("file"), ceil(num_slices), batch_id)

        stream_df = self.spark.readStream.schema(self.schema).parquet(inbox)
        writer = for_each_batch(
            stream_df.withColumn("file", col("_metadata.file_path")), stage_batch
        )
        self._run_streams({"intake": writer})
        return self._work_off_slices(self.spark)

    def _work_off_slices(self, session: SparkSession) -> list[StreamingQuery]:
        """Process the pending slices or, if there are none, finish any interrupted ones."""
        queries = None
        for _ in self.deliveries.release():
            queries = self._work_off(session, self.deliveries.released)
        return queries or self._work_off(session, self.deliveries.released)

    def _work_off(
        self, session: SparkSession, inbox: str, max_files: int | None = None
    ) -> list[StreamingQuery]:
        reader = session.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._run_streams(self.writers(reader.parquet(inbox)))

    def _run_streams(
        self, writers: dict[str, DataStreamWriter]
    ) -> list[StreamingQuery]:
        """Run the queries until all available data is processed. If one fails, stop the others."""
        active_queries = queries = [
            writer.option("checkpointLocation", self.folder / f"progress/{name}")
            .trigger(availableNow=True)
            .start()
            for name, writer in writers.items()
        ]
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return queries


class WatermarkedStreamJob(StreamJob):
    """A job that keeps timely entries in Spark's state store until the watermark passes them.

    Entries delivered after their state may have been evicted are quarantined with a warning
    before they reach the stream, where the watermark would drop them silently.
    """

    needs_order = True

    def busy_clients(self) -> SkewedClients:
        """Return the skewed clients whose state this job salts across several partitions."""
        return self.deliveries.last().busy_clients

    def out_of_order(self) -> DataFrame:
        """Return the timely entries that were delivered too late to be processed."""
        return self.deliveries.set_aside(self.schema)

    def _too_late(self, previous: DeliveryMetadata) -> Column:
        return lit(False) if previous.latest is None else is_expired(previous.latest)

    def _busy_clients(self, df: DataFrame, previous: DeliveryMetadata) -> SkewedClients:
        return find_skewed_clients(
            df, previous.busy_clients, after=previous.latest or 0
        )


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID, then clean up its scratch tables.

    After a restart, the last batch may be retried with the same ID.
    """

    def handle_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(handle_in_scope)
