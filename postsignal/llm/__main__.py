"""Run a ready-made job on a folder of corpus tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from postsignal.llm import queries
from postsignal.session import build_session
from postsignal.sources.outputs import Output

JOBS = (
    queries.document_quality,
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postsignal.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "tables", help="the folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="the folder to write or replace")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    Output(spark, args.output).store(args.job(spark, args.tables))


if __name__ == "__main__":
    main()
