"""Synthetic text data and document helpers for tests."""

from itertools import accumulate
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ing tion".split(),
    "de": "sch ung ein ich ge ver keit ü ö zu ber cht".split(),
    "fr": "eau ou é è ment oi que elle ai ç tre eux".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "x",
    "12345 67890 !?",
    "  two  spaces and others \x00 \x1c\x85 end  ",
    "I'll say it's <|endoftext|> <s> </s> <0x41> ▁marked▁ � DON'T",
    "Ünïcödé ẞ İstanbul 😀👩‍👩‍👧 \U000e0001 \U00011de0 ՘ 日本語のテキスト हिन्दी",
    "\r\n".join(["line;"] * 5) + " " * 70 + "=" * 90,
]

# The operators' output and intermediate column names, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score lang_pred n_tokens n_bytes ids kept component_id n_shingles fingerprint contaminated"
    " item_id spans data row rest start count label draw unwanted key payload original a.b"
).split()


class TextGenerator:
    """Generate synthetic prose with a Zipf-like word frequency distribution."""

    def __init__(self, seed: int, language: str = "en"):
        self.random = Random(seed)
        vocabulary_rng = Random(language)
        self.vocabulary = [
            "".join(
                vocabulary_rng.choices(
                    SYLLABLES[language], k=min(1 + rank // 8, 3 + rank % 3)
                )
            )
            for rank in range(20_000)
        ]
        self._weights = list(accumulate(1 / rank for rank in range(2, 20_002)))

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def sentence(self) -> str:
        return " ".join(self.words(self.random.randint(4, 14))).capitalize() + "."

    def prose(self, num_sentences: int) -> str:
        return " ".join(self.sentence() for _ in range(num_sentences))

    def reworded(self, text: str, fraction: float) -> str:
        """Return the text with the given fraction of its words replaced at random."""
        words = text.split()
        for index in self.random.sample(range(len(words)), int(fraction * len(words))):
            [words[index]] = self.words(1)
        return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    """Build a multi-partition documents DataFrame, using dict keys or list indices as IDs."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark, list(id_text_pairs), "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
