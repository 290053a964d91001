"""Command-line entry point: ``python -m shelfcast.llm JOB --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import build_session, local_session

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.lattice_scores,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.deduplicated_texts,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.source_mix,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfcast.llm", description="Run a job on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="input folder, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = local_session(args.cores) if args.cores else build_session()
    args.job(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
