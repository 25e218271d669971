"""CLI for the corpus plans: ``python -m tastemill.llm PLAN``, run directly or with ``spark-submit``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tastemill.llm.plans import all_plans
from tastemill.session import build_session
from tastemill.sources import files


def main(
    argv: Sequence[str] | None = None, job: Callable[..., DataFrame] | None = None
) -> None:
    """Run ``job``, defaulting to the plan named in the arguments, and write its result to ``OUTPUT/result``."""
    parser = argparse.ArgumentParser(
        description=job.__doc__ if job else "Prepare a text corpus for training."
    )
    if not job:
        parser.add_argument("plan", choices=all_plans())
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="new folder for all that the job writes",
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many local cores instead of a cluster",
    )
    args = parser.parse_args(argv)
    job = job or all_plans()[args.plan]
    spark = build_session(args.local_cores)
    try:
        files.require_input(spark, f"{args.data}/documents.parquet")
        files.require_unused_path(spark, f"{args.output}/result", overwrite=False)
    except OSError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    options = (
        {"output": f"{args.output}/job"}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    job(spark, args.data, **options).write.parquet(f"{args.output}/result")
