"""Bloom filter pre-filtering, which keeps rows that cannot match out of a shuffle join.

A key table that is too large to broadcast still fits in a Bloom filter of about one byte per key.
Each key sets one bit in each word of a single block, and the blocks are stored as a small table.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Gives a false positive rate of about 3%. The rate rises once the filter is capped at MAX_BLOCKS.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1_000_000

_WORD_COLUMNS = [f"_word_{n}" for n in range(4)]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose integer ``key`` may be in ``keys`` and those where it cannot be.

    Neither result shuffles ``rows``. The first may contain false positives, so it still needs an
    exact join.
    """
    num_blocks = min(max(ceil(keys.count() / KEYS_PER_BLOCK), 1), MAX_BLOCKS)
    block_id = expr(f"pmod(hash(bigint(`{key}`)), {num_blocks})")
    masks = {
        word: f"shiftleft(1L, int(shiftright(xxhash64(bigint(`{key}`)), {6 * i}) & 63))"
        for i, word in enumerate(_WORD_COLUMNS)
    }
    bloom_filter = keys.groupBy(block_id.alias("_block")).agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    )
    probed_df = rows.join(broadcast(bloom_filter), block_id == col("_block"), "left")
    might_match = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in masks.items()
    )
    return (
        probed_df.filter(might_match).drop("_block", *_WORD_COLUMNS),
        probed_df.filter(f"NOT ({might_match})").drop("_block", *_WORD_COLUMNS),
    )
