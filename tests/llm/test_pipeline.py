"""Test the pipeline's filtering and how each stage and operator handles edge-case input."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tandemhours import workspace
from tandemhours.files import Folder
from tandemhours.llm.decontamination import find_leaks, flag_contamination
from tandemhours.llm.fingerprints import fingerprint_documents
from tandemhours.llm.language import identify_languages, fit_language_profiles
from tandemhours.llm.near_duplicates import near_duplicate_groups
from tandemhours.llm.quality import fit_quality_model, score_quality
from tandemhours.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from tandemhours.llm.repeats import find_repeats
from tandemhours.llm.token_counts import count_tokens
from tandemhours.llm.toxicity import train_toxicity_model, score_toxicity
from tandemhours.session import run_concurrently
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import TextGenerator, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM_TEXT = " ".join(TextGenerator(9).words(30))

# IDs in the `awkward` fixture: all rows, deduplicated rows, and rows whose text contains letters.
ALL_ROW_IDS = [None, 1, 2, 3, 4, 4, 5]
DISTINCT_DOC_IDS = [None, 1, 2, 3, 4, 5]
DOC_IDS_WITH_LETTERS = [None, 3, 4, 4, 5]


def make_benchmark_df(docs: DataFrame) -> DataFrame:
    return make_df(
        docs.sparkSession, [(1, BENCHMARK_ITEM_TEXT)], "item_id bigint, text string"
    )


def with_label_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: col("doc_id") % 2 for name in ("toxic", "quality")})


OPERATORS = {
    "leaks": (
        lambda df: flag_contamination(df, find_leaks(df, make_benchmark_df(df))),
        ALL_ROW_IDS,
    ),
    "near duplicates": (near_duplicate_groups, DISTINCT_DOC_IDS),
    "token counts": (
        lambda df: count_tokens(df, resolve_tokenizer_path(BYTE_TOKENIZER)),
        ALL_ROW_IDS,
    ),
    "languages": (
        lambda df: identify_languages(df, fit_language_profiles(df)),
        ALL_ROW_IDS,
    ),
    "fingerprints": (fingerprint_documents, ALL_ROW_IDS),
    "repeats": (find_repeats, DISTINCT_DOC_IDS),
    "toxicity": (
        lambda df: score_toxicity(df, train_toxicity_model(df, with_label_columns(df))),
        ALL_ROW_IDS,
    ),
    "quality": (
        lambda df: score_quality(df, fit_quality_model(df, with_label_columns(df))),
        ALL_ROW_IDS,
    ),
}


def make_documents_df(spark, texts: list[tuple]) -> DataFrame:
    return make_df(
        spark,
        [(n, text, "en", "web", len(text or "")) for n, text in texts],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def awkward(spark) -> DataFrame:
    generator = TextGenerator(1)
    texts = [(None, generator.prose(9)), (1, None), (2, ""), (3, generator.prose(9000))]
    base_df = make_documents_df(spark, texts + [(4, generator.prose(9))] * 2)
    null_metadata_df = make_df(
        spark, [(5, generator.prose(9), None, None, None)], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(base_df.union(null_metadata_df))


@pytest.fixture
def data_dir(awkward, tmp_path) -> str:
    make_benchmark_df(awkward).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir, monkeypatch):
    generator = TextGenerator(2)
    page, boilerplate, first_body, second_body, clean_text = (
        generator.prose(count) for count in (30, 8, 20, 20, 20)
    )
    texts = [
        "404 - 500",
        page,
        generator.reworded(page, 0.01),
        f"{boilerplate}\n{first_body}",
        f"{second_body}\n{boilerplate}",
        f"{generator.prose(9)} {BENCHMARK_ITEM_TEXT} {generator.prose(9)}",
        clean_text,
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    # Other jobs may use the shared folder concurrently, so count leftover scratch data in a subfolder.
    isolated_folder = Folder(spark, workspace.resolve_output_folder(spark))
    monkeypatch.setattr(workspace, "shared_folder", lambda _: isolated_folder)
    result_df = corpus_pipeline.run(spark, data_dir)
    expected = [(1, page), (3, texts[3]), (4, f"{second_body}\n"), (6, clean_text)]
    assert rows(result_df, "doc_id", "decoded") == expected
    assert len(isolated_folder.glob("*scratch*")) == 1


def test_decontamination_detects_leaks_and_short_items_after_repeat_removal(
    spark, tmp_path
):
    generator = TextGenerator(3)
    items = [
        " ".join(generator.random.sample(generator.vocabulary[100:], 27 + n))
        for n in range(9)
    ]
    partial_quotes = [
        f"{generator.prose(5)} {' '.join(item.split()[:18])}" for item in items
    ]
    short_item = " ".join(generator.vocabulary[500:505])
    contaminated_texts = [
        f"{generator.prose(5)} {item} {generator.prose(5)}"
        for item in [*items, short_item]
    ]
    docs = make_documents_df(
        spark, list(enumerate(partial_quotes + contaminated_texts))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_df(
        spark, list(enumerate([*items, short_item])), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    deduplicated_df = workspace.materialize(
        corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    )
    assert not any(
        item in text for (text,) in rows(deduplicated_df, "text") for item in items
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, deduplicated_df, str(tmp_path)
    )
    assert rows(decontaminated_df, "doc_id", "text") == list(enumerate(partial_quotes))


def test_rejects_corpus_without_language_labels(spark, awkward, data_dir):
    unlabelled_df = awkward.withColumn("lang", lit(None).cast("string"))
    with pytest.raises(ValueError, match="No language was learned"):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, data_dir)


def test_pipeline_handles_empty_input(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == []


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("language_id", DOC_IDS_WITH_LETTERS),
        ("near_dedup", DISTINCT_DOC_IDS),
        ("suffix_dedup", DISTINCT_DOC_IDS),
        ("decontamination", ALL_ROW_IDS),
    ],
)
def test_filter_stage_preserves_schema_and_retained_rows(
    spark, awkward, data_dir, name, survivors
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows_by_id = {row[0]: row for row in rows(awkward)}
    filtered_df, empty_df = run_concurrently(
        spark,
        lambda: stage(spark, awkward, data_dir),
        lambda: stage(spark, awkward.limit(0), data_dir),
    )
    assert filtered_df.dtypes == empty_df.dtypes == awkward.dtypes
    assert rows(filtered_df) == [rows_by_id[doc_id] for doc_id in survivors]
    assert empty_df.isEmpty()


def test_encode_stage_encodes_every_row(spark, awkward, data_dir):
    encoded_df = corpus_pipeline.encode(spark, awkward, data_dir)
    assert rows(encoded_df, "doc_id", "decoded") == rows(
        awkward.fillna(""), "doc_id", "text"
    )
    assert corpus_pipeline.encode(spark, awkward.limit(0), data_dir).isEmpty()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(spark, awkward, name):
    operator, expected_ids = OPERATORS[name]
    result_df, empty_df = run_concurrently(
        spark, lambda: operator(awkward), lambda: operator(awkward.limit(0))
    )
    assert [row[0] for row in rows(result_df)] == expected_ids
    assert empty_df.dtypes == result_df.dtypes and rows(empty_df) == []
