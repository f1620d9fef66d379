"""The fill-in-the-middle (FIM) transformation, used to train autoregressive models for infilling.

A text is split into prefix, middle and suffix, and the middle is moved to the end, with a marker
before each part. All random choices are derived from a hash of the seed and the document id, so
task retries and reruns are deterministic. See Bavarian et al., "Efficient training of language
models to fill in the middle" (2022).
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    isnull,
    lit,
    sha2,
    substring,
    substring_index,
    when,
)

from tandemhours.llm.fenwick import UNIT_START_MASKS, TextUnitIndex
from tandemhours.llm.support.blocks import Block, Columns, get_utf8_bytes, map_blocks
from tandemhours.llm.support.utf8 import slice_by_offsets, sanitize_utf8

PLAIN = "plain"
FIM_PARTS = ("prefix", "middle", "suffix")
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLIT_SCHEMA = (
    "doc_id bigint, form string, n_units bigint, prefix_chars bigint, middle_chars bigint,"
    " prefix string, middle string, suffix string"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates, split granularity and markers for the FIM transformation."""

    seed: int = 1
    percent: int = 90
    """The percentage of texts to transform."""
    suffix_first_percent: int = 20
    """The percentage of transformed texts that use the ``spm`` format instead of ``psm``."""
    unit: str = "code_point"
    """The split granularity: ``code_point``, ``word`` or ``line``."""
    prefix_marker: str = "<P>"
    middle_marker: str = "<M>"
    suffix_marker: str = "<S>"

    def __post_init__(self):
        if self.unit not in UNIT_START_MASKS:
            raise ValueError(f"unit must be one of {', '.join(UNIT_START_MASKS)}")
        markers = self.markers.values()
        nested = any(marker in other for marker, other in permutations(markers, 2))
        overlapping = any(
            other.startswith(marker[start:])
            for marker, other in product(markers, repeat=2)
            for start in range(1, len(marker))
        )
        if nested or overlapping:
            raise ValueError("Markers that can overlap could not be told apart again")

    @property
    def markers(self) -> dict[str, str]:
        """A mapping from part name to marker."""
        return dict(
            zip(FIM_PARTS, (self.prefix_marker, self.middle_marker, self.suffix_marker))
        )


def fill_in_the_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation to a deterministic sample of the documents.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    Both split points are sampled uniformly over the text's units, and any part may be empty. The two
    lengths are in code points and are null for the ``plain`` form, whose output is the input text.

    A null text is treated as empty. Empty texts, texts that already contain a marker and rows with a
    null id stay ``plain``. Texts are never truncated. Duplicate rows are split identically, and empty
    input gives empty output. Other columns are ignored, and no shuffle is required.
    """
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    first_cut, second_cut, sample_hash, format_hash = (
        conv(substring(digest, start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    )
    text, markers = col("text"), config.markers
    is_ineligible = reduce(
        or_, map(text.contains, markers.values()), isnull("doc_id") | (text == "")
    )
    form = (
        when(is_ineligible | (sample_hash % 100 >= config.percent), PLAIN)
        .when(format_hash % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    inputs = (
        docs.select(col("doc_id").cast("bigint"), sanitize_utf8("text"))
        .withColumns({"form": form, "first_cut": first_cut, "second_cut": second_cut})
        .fillna(0, ["first_cut", "second_cut"])
    )

    output = concat(*FIM_PARTS)
    for name, parts in FIM_FORMATS.items():
        marked_parts = (
            segment for part in parts for segment in (lit(markers[part]), part)
        )
        output = when(col("form") == name, concat(*marked_parts)).otherwise(output)
    length_cols = (
        when(col("form") != PLAIN, col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    split_docs = map_blocks(inputs, partial(_split_block, config.unit), _SPLIT_SCHEMA)
    return split_docs.select(
        "doc_id", "n_units", "form", *length_cols, output.alias("output")
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from a FIM ``output``, or return null if ``form`` is unknown."""
    text = when(form == PLAIN, output)
    for name, parts in FIM_FORMATS.items():
        segments, remaining = {}, output
        for part in reversed(parts):
            segments[part] = substring_index(remaining, config.markers[part], -1)
            remaining = substring_index(remaining, config.markers[part], 1)
        text = text.when(form == name, concat(*map(segments.get, FIM_PARTS)))
    return text


def _split_block(unit: str, block: Block) -> Columns:
    index = TextUnitIndex(get_utf8_bytes(block), unit)
    split_hashes = np.stack([block["first_cut"], block["second_cut"]])
    split_points = np.sort(split_hashes % (index.unit_counts + 1), axis=0)
    (prefix_end, prefix_chars), (middle_end, middle_end_chars) = map(
        index.locate, split_points
    )
    starts = np.column_stack([index.bounds[:-1], prefix_end, middle_end]).ravel()
    segments = slice_by_offsets(index.data, np.append(starts, index.bounds[-1])).cast(
        pa.string()
    )
    parts = (segments[offset :: len(FIM_PARTS)] for offset in range(len(FIM_PARTS)))
    sizes = index.unit_counts, prefix_chars, middle_end_chars - prefix_chars
    return block["doc_id"], block["form"], *sizes, *parts
