"""CLI entry point: ``python -m roadpulse.llm <query> --data-dir ... --output ...``."""

import argparse
import inspect
from collections.abc import Sequence

from roadpulse.llm import queries
from roadpulse.session import build_session

QUERIES = (
    queries.extract_pages,
    queries.document_quality,
    queries.similar_documents,
    queries.repeated_passages,
    queries.score_documents,
    queries.mix_documents,
    queries.encode_documents,
    queries.conversation_trees,
    queries.shard_documents,
    queries.nearest_embeddings,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadpulse.llm", description="Training-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session() as spark:
        args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
