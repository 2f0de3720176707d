"""Run a corpus job on a directory of Parquet tables and save the result under the job's name."""

import argparse
from collections.abc import Sequence

from panelmend.jobs import run_job
from panelmend.llm import queries
from panelmend.session import get_or_create_session

JOBS = (
    queries.document_languages,
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.token_counts,
    queries.sampled_segmentations,
    queries.document_fingerprints,
    queries.document_licenses,
    queries.embedding_neighbours,
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelmend.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for job in JOBS:
        # Escape percent signs, which argparse treats as format specifiers in help text.
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument("data_dir")
        job_parser.add_argument("output_dir")
        job_parser.set_defaults(job=job)
    command = parser.parse_args(arguments)
    result_df = run_job(
        command.job, get_or_create_session(), command.data_dir, command.output_dir
    )
    print(
        f"{command.job.__name__} gave {result_df.count()} rows; see 'panelmend status {command.output_dir}'"
    )


if __name__ == "__main__":
    main()
