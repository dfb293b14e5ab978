"""Command-line entry point: ``python -m yenbook.llm <query> <tables> <output>``."""

import argparse
from collections.abc import Sequence

from yenbook.llm import queries
from yenbook.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.license_findings,
    queries.pseudonymized_documents,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.repeated_runs,
    queries.exact_copies,
    queries.near_copy_components,
    queries.source_mix,
    queries.packed_pieces,
    queries.document_shards,
    queries.document_proofs,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="yenbook.llm", description="Prepare a text corpus, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.query is queries.pseudonymized_documents and not spark.conf.get(
        queries.PSEUDONYM_SECRET_CONF, None
    ):
        parser.error(
            f"set {queries.PSEUDONYM_SECRET_CONF}, or anyone could undo the pseudonyms"
        )
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
