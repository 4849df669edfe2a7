"""Run a ready-made corpus job over a data folder, and write its whole result as Parquet."""

import argparse
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import build_session

JOBS = (
    queries.archived_pages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_labels,
    queries.near_duplicate_groups,
    queries.token_counts,
    queries.source_mixture,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the corpus tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data_dir).write.parquet(args.output)
