"""Score bank accounts for suspicious activity."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from ledgersift.jobs import stages
from ledgersift.jobs.end_to_end import run_all
from ledgersift.ml.boosting import STANDARD_FIT, BoostingSettings
from ledgersift.ml.model_store import load_newest_model
from ledgersift.plans.catalog import get_named_queries
from ledgersift.session import build_session
from ledgersift.sources.inputs import read_alerts, read_roster
from ledgersift.streaming.aggregates import (
    AccountFeatureStream,
    HourlyChannelStream,
    RosterScoreStream,
)
from ledgersift.streaming.landing import (
    AlertedLegStream,
    DistinctTransferStream,
    ReturnedTransferStream,
)
from ledgersift.streaming.sessions import SessionStream

STREAMS = {
    "distinct-transfers": DistinctTransferStream,
    "features": AccountFeatureStream,
    "scores": RosterScoreStream,
    "hourly-totals": HourlyChannelStream,
    "notices": AlertedLegStream,
    "sessions": SessionStream,
    "returns": ReturnedTransferStream,
}
_STREAM_INPUTS = {
    "alerts": read_alerts,
    "roster": read_roster,
    "model": load_newest_model,
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, save: str | None
) -> None:
    """Run a named query on a data directory, and show or save its result."""
    query = get_named_queries()[name]
    requires_output = "output" in inspect.signature(query).parameters
    if requires_output and output is None:
        raise SystemExit(f"{name} stores results; name a folder for them with --output")
    result = (
        query(spark, data_dir, output) if requires_output else query(spark, data_dir)
    )
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=False)


def run_stream(
    spark: SparkSession,
    kind: str,
    landing: str,
    output: str,
    interval: str | None,
    **paths,
) -> None:
    """Incrementally update a table from the Parquet transfer files that arrive in a landing directory."""
    required_inputs = [
        name
        for name in inspect.signature(STREAMS[kind]).parameters
        if name in _STREAM_INPUTS
    ]
    if missing := [f"--{name}" for name in required_inputs if paths[name] is None]:
        raise SystemExit(f"the {kind} stream needs {' and '.join(missing)}")
    inputs = {
        name: _STREAM_INPUTS[name](spark, paths[name]) for name in required_inputs
    }
    STREAMS[kind](spark, output, **inputs).start(
        landing, interval=interval
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        usage: str, job: Callable | None, summary: str
    ) -> argparse.ArgumentParser:
        name, *paths = usage.split()
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    run = add_command(
        "run transfers alerts roster output",
        run_all,
        "run the next four stages, or resume them",
    )
    features = add_command(
        "features transfers output", stages.build_features, "build the account features"
    )
    trainset = add_command(
        "trainset features alerts output",
        stages.build_trainset,
        "draw a balanced training set",
    )
    train = add_command(
        "train trainset output",
        stages.train_model,
        "train the model and choose its threshold",
    )
    score = add_command(
        "score features model roster output",
        stages.score_roster,
        "score a roster of accounts",
    )
    ingest = add_command(
        "ingest transfers output",
        stages.ingest_transfers,
        "store the cleaned transfers as Parquet",
    )
    query = add_command("query", run_query, "run a named query on a data folder")
    stream = add_command(
        "stream", run_stream, "keep a table current while files of transfers land"
    )
    add_command("list", None, "list the named queries")

    for csv_command in (run, ingest, features, trainset, score):
        csv_command.add_argument(
            "--single-line",
            dest="multiline",
            action="store_false",
            help="no field holds a line break, so large CSV files can be read in parallel",
        )
    for feature_command in (run, features):
        feature_command.add_argument(
            "--legacy-self-ratio", action="store_true", help="set self_txn_ratio to 0"
        )
    for train_command in (run, train):
        for name, default in asdict(STANDARD_FIT).items():
            flag = f"--{name.replace('_', '-')}"
            train_command.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
    trainset.add_argument("--seed", type=int, default=STANDARD_FIT.seed)
    train.add_argument(
        "--use-timestamps",
        action="store_true",
        help="also learn from first_txn and last_txn",
    )
    score.add_argument(
        "--threshold",
        help="a threshold file to use instead of the model's own threshold",
    )

    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="the folder for whatever the query stores")
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )

    stream.add_argument("kind", choices=STREAMS)
    stream.add_argument("landing")
    stream.add_argument("output")
    stream.add_argument(
        "--interval",
        help="keep running with a batch every interval, such as '1 minute'",
    )
    for name in _STREAM_INPUTS:
        stream.add_argument(f"--{name}")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    if job is None:
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    if "settings" in inspect.signature(job).parameters:
        args["settings"] = BoostingSettings(
            **{name: args.pop(name) for name in asdict(STANDARD_FIT)}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    job(build_session(master), **args)
