"""Run vectorized functions over a DataFrame in small blocks of rows.

Spark's Arrow batches can be tens of megabytes, and vectorized code allocates temporary arrays many
times the size of its input, so batches are split into smaller blocks. A block holds at least one
row, so a task's peak memory depends only on the longest single text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tandemhours.llm.support.shipping import ship_package

BLOCK_BYTES = 1 << 18
SUM_PARTITIONS = 256
MAX_COLLECTED_BYTES = 32 << 20

Block = pa.RecordBatch
Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[Block]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's blocks. It may yield any number of column lists."""
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    names = rows.columns

    def map_batches(batches: Iterator[Block]) -> Iterator[Block]:
        for columns in func(
            iter_blocks(batch.rename_columns(names) for batch in batches)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    # Rename columns to their positions, since ``mapInArrow`` fails on names with dots.
    return rows.toDF(*map(str, range(len(names)))).mapInArrow(map_batches, spark_schema)


def map_blocks(
    rows: DataFrame, func: Callable[[Block], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each block of rows and return its output columns as a DataFrame."""
    return map_partitions(rows, lambda blocks: map(func, blocks), schema)


def sum_over_blocks(
    rows: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[Block]], None],
    shape: tuple[int, ...],
    tasks: int | None = None,
) -> np.ndarray:
    """Aggregate all rows into an array of a fixed shape by summing per-task results.

    ``accumulate(total, blocks)`` adds a task's contribution to a zeroed array in place. The partial
    sums are reduced chunk by chunk on the executors, so the driver collects only one array
    regardless of the task count. This shuffle is skipped if ``tasks`` is set low enough for all
    partial sums to fit in ``MAX_COLLECTED_BYTES``.
    """
    result = np.zeros(shape)
    skip_shuffle = tasks is not None and tasks * result.nbytes <= MAX_COLLECTED_BYTES
    views = np.array_split(result.ravel(), 1 if skip_shuffle else SUM_PARTITIONS)
    num_chunks = len(views)

    def sum_partition(blocks: Iterator[Block]) -> Iterator[Columns]:
        total = np.zeros(shape)
        accumulate(total, blocks)
        if total.any():
            chunks = np.array_split(total.ravel(), num_chunks)
            yield np.arange(num_chunks), [chunk.tobytes() for chunk in chunks]

    def merge_chunks(blocks: Iterator[Block]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for block in blocks:
            for chunk_id, values in rows_of(block):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(values)
        yield list(totals), [total.tobytes() for total in totals.values()]

    schema = "part bigint, values binary"
    sums_df = map_partitions(
        rows if tasks is None else rows.coalesce(tasks), sum_partition, schema
    )
    if not skip_shuffle:
        sums_df = map_partitions(sums_df.repartition("part"), merge_chunks, schema)
    for chunk_id, values in sums_df.collect():
        views[chunk_id] += np.frombuffer(values)
    return result


def iter_blocks(batches: Iterable[Block]) -> Iterator[Block]:
    """Split batches into blocks of about ``BLOCK_BYTES``."""
    return (block for batch in batches for block in _split_batch(batch))


def group_blocks(blocks: Iterable[Block], size: int) -> Iterator[list[Block]]:
    """Group consecutive blocks into lists of about ``size`` bytes."""
    group, group_bytes = [], 0
    for block in blocks:
        group.append(block)
        group_bytes += block.nbytes
        if group_bytes >= size:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def texts_in(block: Block, column: str = "text") -> list[str]:
    """Return a text column as Python strings, treating nulls as empty."""
    return [text or "" for text in block[column].to_pylist()]


def get_utf8_bytes(block: Block | pa.Table, column: str = "text") -> list[bytes]:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return [data or b"" for data in block[column].cast(pa.large_binary()).to_pylist()]


def rows_of(block: Block) -> Iterator[tuple]:
    """Iterate over a block's rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in block.columns))


def rows_to_columns(rows: Iterable[Sequence], width: int) -> Columns:
    """Transpose rows into ``width`` columns, which are empty if there are no rows."""
    return list(zip(*rows)) or [()] * width


def _split_batch(batch: Block) -> Iterator[Block]:
    row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 8 * column.value_lengths().fill_null(0).to_numpy().astype(
                np.int64
            )
    block_ids = (np.cumsum(row_sizes) - row_sizes) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
