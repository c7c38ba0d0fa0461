"""Command-line interface for the corpus jobs. See ``python -m lateline.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from lateline.llm import queries
from lateline.session import build_session
from lateline.sources.files import Location
from lateline.sources.tables import VersionedTable

JOBS = (
    queries.url_verdicts,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.document_fingerprints,
    queries.source_mix,
    queries.chat_perspectives,
    queries.document_shards,
    queries.piece_ids,
    queries.training_order,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lateline.llm", description="Prepare text for language-model training."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        command.add_argument("--output", required=True, help="the folder to write to")
        command.set_defaults(job=job)
    arguments = parser.parse_args(argv)

    spark = build_session(arguments.master)
    if "output" in inspect.signature(arguments.job).parameters:
        arguments.job(spark, arguments.data, arguments.output)
    else:
        VersionedTable(Location(spark, arguments.output)).replace(
            arguments.job(spark, arguments.data)
        )


if __name__ == "__main__":
    main()
