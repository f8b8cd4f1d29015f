"""Command-line interface. Run with ``python -m txnscore <job> <paths>`` or through ``spark-submit``.

Each job's arguments are derived from its function signature. Parameters without a default become
positional arguments; the rest become options if they have an entry in ``_OPTIONS``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnscore.models.registry import STAGES
from txnscore.plans import (
    backtest,
    convert,
    incremental,
    ingest,
    prepare,
    refresh,
    report,
    score,
    scorecard,
    train,
)
from txnscore.sources import commits
from txnscore.sources.csv_records import MULTI_LINE_SETTING
from txnscore.streaming import profiles, service, transactions
from txnscore.streaming.arrivals import FileStreamSource

JOBS: dict[str, Callable] = {
    "profile": report.profile,
    "ingest": ingest.ingest_csv,
    "convert": convert.convert_csv,
    "export": ingest.export_csv,
    "prepare": prepare.prepare,
    "train": train.train,
    "promote": train.promote,
    "score": score.score,
    "scorecard": scorecard.scorecard,
    "hold-out-customers": backtest.hold_out_customers,
    "hold-out-months": backtest.hold_out_later_months,
    "encode-requests": score.encode_requests,
    "replay": score.replay,
    "refit": refresh.refit,
    "rebuild": refresh.rebuild,
    "merge-customers": incremental.merge_customers,
    "upsert-scores": incremental.upsert_scores,
    "snapshots": incremental.backfill_snapshots,
    "serve": service.serve,
    "monitor": service.monitor,
    "ingest-arrivals": transactions.ingest_arrivals,
    "track-customers": transactions.track_customers,
    "score-deliveries": transactions.score_deliveries,
    "track-profile": profiles.track_profile,
    "superseded": commits.superseded,
}

_OPTIONS = {
    "seed": {"type": int, "help": "seed of everything that is random"},
    "version": {"type": int, "help": "the model version to use"},
    "stage": {"choices": STAGES},
    "preprocessor_path": {
        "help": "a saved preprocessor to use instead of the model's own"
    },
    "time_format": {
        "help": "Spark datetime pattern of times that are not ISO 8601, as in 'MM/dd/yyyy HH:mm'"
    },
    "loads": {"type": int, "help": "the number of steps in which to merge the backlog"},
    "months": {
        "type": dt.date.fromisoformat,
        "nargs": "+",
        "help": "first days of the months to write again",
    },
    "train_month": {
        "type": dt.date.fromisoformat,
        "help": "a day of the last month to train on",
    },
    "test_month": {
        "type": dt.date.fromisoformat,
        "help": "a day of the last month to test on",
    },
    "strict": {
        "action": "store_true",
        "help": "fail at a malformed file instead of reporting it",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job_name = args.pop("job")
    if "source" in args:
        source_args = [
            args.pop(key)
            for key in ("source", "format", "max_files_per_batch", "poll_interval")
        ]
        args["source"] = FileStreamSource(*source_args)
    rows_to_show = args.pop("show", 0)
    # Enable INFO logging so jobs can report their current output directory.
    logging.basicConfig(format="%(message)s")
    logging.getLogger("txnscore").setLevel(logging.INFO)

    spark = _create_spark_session(job_name)
    if args.pop("multi_line"):
        spark.conf.set(MULTI_LINE_SETTING, "true")
    result = JOBS[job_name](spark, **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, str):
        print(result)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif isinstance(result, DataFrame) and rows_to_show:
        result.show(rows_to_show)


def _create_spark_session(job_name: str) -> SparkSession:
    """Get or create the SparkSession for a job.

    The master, resource sizing and ``spark.checkpoint.dir`` are left to ``spark-submit`` and the cluster defaults.
    """
    builder = SparkSession.builder.appName(f"txnscore {job_name}")
    # Clean up this run's checkpoints once they are unreferenced, so they don't accumulate in long-running streams.
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnscore", description="Credit-risk scoring from transaction histories."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted CSV fields may hold line breaks",
        )
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--show",
                type=int,
                default=0,
                metavar="ROWS",
                help="print rows of the result",
            )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if parameter.default is parameter.empty:
        subparser.add_argument(name, **_OPTIONS.get(name, {}))
    elif name in _OPTIONS:
        subparser.add_argument(
            "--" + name.replace("_", "-"), default=parameter.default, **_OPTIONS[name]
        )
    if name == "source":
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "csv")
        )
        subparser.add_argument("--max-files-per-batch", type=int)
        subparser.add_argument(
            "--poll-interval",
            help="keep running and look for files this often, as in '10 seconds'",
        )
