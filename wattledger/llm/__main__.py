"""CLI entry point: ``python -m wattledger.llm QUERY --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wattledger.llm import queries
from wattledger.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_notices,
    queries.near_duplicate_groups,
    queries.pseudonymized_documents,
    queries.language_model_scores,
    queries.document_rates,
    queries.nearest_embeddings,
    queries.piece_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="wattledger.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument("--master", help="Spark master, such as local[8]")
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
