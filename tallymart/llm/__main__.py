"""Run one corpus job from the command line, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallymart.llm import queries
from tallymart.session import build_session

JOBS = (
    queries.similar_documents,
    queries.formatted_chats,
    queries.document_licenses,
    queries.benchmark_contamination,
    queries.document_toxicity,
    queries.nearest_vectors,
    queries.document_secrets,
    queries.document_token_counts,
    queries.document_likelihoods,
    queries.mixed_sources,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallymart.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
