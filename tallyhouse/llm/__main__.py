"""Run one corpus job over a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.url_verdicts,
        jobs.near_copy_groups,
        jobs.repeated_passages,
        jobs.repeated_bytes,
        jobs.benchmark_overlap,
        jobs.chat_transcripts,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data", help="folder with the corpus tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
