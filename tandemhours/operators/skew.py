"""Finding hot keys, and joining in ways that survive them."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from tandemhours.session import get_shuffle_partitions
from tandemhours.workspace import materialize

MAX_LISTED_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000
SALT_BUCKETS = 16
# A hot key is cut into pieces this many times smaller than an average task.
SPLITS_PER_TASK = 16

IS_HOT = "_is_hot"


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, known by their hashes.

    Another key may share a hash, so hot keys must be treated in a way that is right for any key.
    """

    key_hash: Column
    is_listed: Column
    """Holds for the hottest keys, and needs no join on the very keys that are skewed."""
    table: DataFrame | None
    """All of them, if too many to list. No unlisted one is large enough to skew a join."""

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the column ``IS_HOT``."""
        if self.table is None:
            return rows.withColumn(IS_HOT, self.is_listed)
        scattered = when(self.is_listed, xxhash64("*")).otherwise(self.key_hash)
        return (
            rows.withColumn("_probe", scattered)
            .join(self.table, col("_probe") == col("_key_hash"), "left")
            .withColumn(IS_HOT, self.is_listed | isnotnull("_key_hash"))
            .drop("_probe", "_key_hash")
        )


@dataclass(frozen=True)
class KeyCounts:
    """The largest keys of a table. One count can serve several searches for hot keys."""

    rows: DataFrame
    keys: tuple[str, ...]
    more_than: int
    total: int
    largest: list[tuple[int, int]]
    """The hash and size of the largest keys that have more than ``more_than`` rows."""


def count_keys(rows: DataFrame, keys: Sequence[str], more_than: int) -> KeyCounts:
    """Count the rows of each key, for searches that ask for more than ``more_than`` or above."""
    counted = _largest_keys(
        rows, expr(_hash_sql(keys)), more_than, MAX_LISTED_HOT_KEYS + 1
    )
    return KeyCounts(rows, tuple(keys), more_than, *counted)


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    more_than: int,
    share: float = 0,
    counts: KeyCounts | None = None,
) -> HotKeys | None:
    """The keys with more than ``more_than`` rows and more than ``share`` of all rows, if any.

    This runs a job, which reads only the key columns and counts before it shuffles. Earlier
    ``counts`` stand in for the rows and save that job, if they have these keys and reach as low.
    """
    if counts is None or counts.keys != tuple(keys) or counts.more_than > more_than:
        counts = count_keys(rows, keys, more_than)
    hash_sql = _hash_sql(keys)
    key_hash = expr(hash_sql)
    least = max(more_than, share * counts.total)
    hashes = [f"{value}L" for value, size in counts.largest if size > least]
    if not hashes:
        return None

    listed = ", ".join(hashes[:MAX_LISTED_HOT_KEYS])
    table = None
    if len(hashes) > MAX_LISTED_HOT_KEYS:
        sizes = counts.rows.groupBy(key_hash.alias("_key_hash")).count()
        table = broadcast_if_small(
            materialize(sizes.filter(col("count") > least).drop("count"))
        )
    return HotKeys(
        key_hash, expr(f"{hash_sql} IN ({listed})" if listed else "false"), table
    )


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _largest_keys(
    rows: DataFrame, key_hash: Column, more_than: int, limit: int
) -> tuple[int, list[tuple[int, int]]]:
    """The number of rows, and the hash and size of the largest keys."""
    # The rollup adds the total as a row without a hash, which sorts first.
    largest = (
        rows.select(key_hash.alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(f"count > {more_than}")
        .orderBy(desc("count"), "key_hash")
        .take(limit + 1)
    )
    return largest[0]["count"] if largest else 0, largest[1:]


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    spread_by: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Look rows up by a key that may be hot or often null, without help from adaptive execution.

    A short lookup is broadcast, so its rows must be narrow. Any other goes to ``spread_join``.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how, census)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """A shuffled join, on one column or several, in which the hot keys of ``rows`` are salted.

    The large keys are counted, in ``census`` if that is given. The rows of each are spread by the
    column ``spread_by``, in proportion to their number, and the key's row of the lookup is sent to
    all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    tasks = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*keys)
    total, largest = _largest_keys(
        rows if census is None else census, key_hash, 0, 2 * tasks
    )
    shares = {value: size * tasks / total for value, size in largest}
    pieces = [
        f"{value}L, {ceil(n * SPLITS_PER_TASK)}"
        for value, n in shares.items()
        if n >= 0.5
    ]
    if not pieces:
        return rows.join(lookup, keys, how)
    ways = coalesce(try_element_at(expr(f"map({', '.join(pieces)})"), key_hash), lit(1))
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), ways))
    # Equal values hash alike only if they have the same type.
    typed = lookup.withColumns(
        {own: col(own).cast(rows.schema[own].dataType) for own in keys}
    )
    copies = typed.withColumn("_salt", explode(sequence(lit(0), ways - 1)))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a narrow lookup table for broadcast, after checking that it is short.

    A longer one is returned as it is and takes part in an ordinary shuffled join.
    """
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def is_broadcastable(lookup: DataFrame) -> bool:
    """Whether a table is short enough to broadcast. A long one is read only until that is plain."""
    return not lookup.select().offset(MAX_BROADCAST_ROWS).take(1)


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may have a hot key to a table that was just grouped by that key.

    Adaptive execution splits a hot key over many tasks only if both sides of the join come
    straight from a shuffle. The aggregate would be joined where it lies, and the hot key would
    stay in one task. Giving up its partitioning costs one shuffle of the smaller side.
    """
    return rows.join(aggregate.repartition(xxhash64(*keys)), list(keys), how)


def left_join_nullable_key(
    rows: DataFrame, lookup: DataFrame, key: str, place: str | None = None
) -> DataFrame:
    """A left join on an id that is often null.

    A plain join would send all rows without an id to one task, only to match nothing there. Here
    they are scattered by their content, or by the column ``place``, which must equal the id
    wherever there is one.
    """
    scattered = col(place) if place else coalesce(key, xxhash64(*rows.columns))
    matches = (scattered == col("_lookup_key")) & isnotnull(key)
    renamed = lookup.withColumnRenamed(key, "_lookup_key")
    return rows.join(renamed, matches, "left").drop("_lookup_key")


def salted_semi_join(
    rows: DataFrame, known: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Keep the rows whose key is among the ``known`` ones, without help from adaptive execution.

    Stateful streams run without it. If there are too many keys to broadcast, each key's rows are
    spread over several tasks by the column ``spread_by``, and the key is sent to all of these.
    """
    keys = known.select(key)
    if is_broadcastable(keys):
        return rows.join(broadcast(keys), key, "left_semi")
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(SALT_BUCKETS)))
    copies = keys.withColumn("_salt", explode(lit(list(range(SALT_BUCKETS)))))
    return salted.join(copies.hint("merge"), [key, "_salt"], "left_semi").drop("_salt")
