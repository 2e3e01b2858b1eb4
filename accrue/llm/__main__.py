"""Command-line interface: ``python -m accrue.llm`` or ``spark-submit accrue/llm/__main__.py``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from accrue.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.url_verdicts,
    jobs.language_predictions,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.token_digests,
    jobs.packed_pieces,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="accrue.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument(
            "--input", required=True, help="folder of the source tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("accrue.llm").getOrCreate()
    options.job(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
