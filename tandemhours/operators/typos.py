"""A fuzzy join on strings at edit distance 1 that avoids pairwise comparison within each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein

from tandemhours.session import estimate_shuffle_partitions
from tandemhours.workspace import materialize


def single_edit_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_text: str,
    right_text: str,
) -> DataFrame:
    """Return distinct pairs of rows with equal keys and a Levenshtein distance of exactly 1.

    Each string is expanded into every prefix/suffix split that skips zero or one code point. Two
    strings share a split only if they are equal or differ by one insertion, deletion or
    substitution, so the join generates no other candidate pairs. Apart from the join keys, the
    column names of the two sides must not collide.

    Spark's size estimates ignore the exploded splits, so the splits are counted to choose the
    number of join partitions, and neither side is broadcast.
    """
    left = materialize(left)
    right = materialize(right)
    texts = left.select(col(left_text).alias("text")).union(right.select(right_text))
    (num_splits,) = texts.selectExpr("coalesce(sum(2 * length(text) + 1), 0)").first()
    num_partitions = estimate_shuffle_partitions(left.sparkSession, num_splits)
    join_keys = [*keys, "_split"]
    return (
        _with_splits(left, left_text)
        .repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(
            _with_splits(right, right_text).repartition(num_partitions, *join_keys),
            join_keys,
        )
        .filter(levenshtein(left_text, right_text, threshold=1) == 1)
        .drop("_split")
        .distinct()
    )


def _with_splits(df: DataFrame, text_col: str) -> DataFrame:
    return (
        df.selectExpr("*", f"explode(sequence(0, length({text_col}))) AS _kept")
        .selectExpr("*", "explode(array(0, 1)) AS _skipped")
        .filter(f"_kept + _skipped <= length({text_col})")
        .selectExpr(
            *df.columns,
            f"xxhash64(_kept, left({text_col}, _kept), substr({text_col}, _kept + _skipped + 1)) AS _split",
        )
    )
