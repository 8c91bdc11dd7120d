"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import functions as F

from scorefold.catalog import discover_jobs
from scorefold.config import Scheme, Settings
from scorefold.plans.publishing import delivery_gate
from scorefold.session import build_session
from scorefold.sources.exports import export_csv
from scorefold.sources.folders import stage
from scorefold.sources.warehouse import Warehouse


def _parse_job_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    if value.startswith("@"):
        value = Path(value[1:]).read_text(encoding="utf-8")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scorefold", description="Pay-for-performance reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="folder of the input tables"
    )
    run_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder for stored tables and exports",
    )
    run_parser.add_argument(
        "--scheme",
        type=Path,
        metavar="FILE",
        help="JSON file of rules that differ from the defaults",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_job_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job option; @FILE reads it",
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="most files in one batch of a streaming job",
    )
    run_parser.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="partitions of a streaming job's state",
    )
    run_parser.add_argument(
        "--use-stored",
        action="store_true",
        help="report on the tables of the last monthly update",
    )
    run_parser.add_argument(
        "--export",
        metavar="NAME",
        help="also export the whole result as CSV under this name",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    job = discover_jobs()[args.job]
    options = dict(args.set)
    if unknown_options := set(options) - set(inspect.getfullargspec(job).kwonlyargs):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    scheme = (
        Scheme.from_json(args.scheme.read_text(encoding="utf-8"))
        if args.scheme
        else Scheme()
    )
    settings = Settings(
        args.output,
        scheme,
        args.files_per_batch,
        args.use_stored,
        args.state_partitions,
    )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scorefold").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.input, settings, **options)
    if args.export:
        result_df = export_csv(
            Warehouse(spark, args.output), args.export, stage(result_df)
        )
    result_df.show()
    if (
        job is delivery_gate
        and not result_df.agg(F.bool_and(~F.col("update_stopped"))).first()[0]
    ):
        raise SystemExit("The monthly update was stopped by a bad delivery")
