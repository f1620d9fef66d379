"""Run a named corpus query on a folder of tables, and write its result to a new Parquet folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tandemhours.llm import queries
from tandemhours.session import build_session
from tandemhours.workspace import scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.archived_pages,
        queries.benchmark_leaks,
        queries.byte_pair_round_trip,
        queries.conversation_audits,
        queries.document_fingerprints,
        queries.infilled_texts,
        queries.language_predictions,
        queries.near_duplicates,
        queries.piece_round_trip,
        queries.quality_scores,
        queries.repaired_conversations,
        queries.repeated_passages,
        queries.token_counts,
        queries.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="python -m tandemhours.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--input", required=True, help="the folder of tables")
    parser.add_argument("--output", required=True, help="the folder of the result")
    args = parser.parse_args(argv)
    with scratch_scope():
        session = spark or build_session(f"tandemhours {args.name}")
        QUERIES[args.name](session, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
