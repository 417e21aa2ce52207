"""The command line: one subcommand per scheduled job, and ``query`` for any named query."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tidewheel.plans.budget import queries as budget_queries
from tidewheel.plans.budget.averages import BUDGET, FORECAST
from tidewheel.plans.budget.extract import export_extract
from tidewheel.plans.capture import queries as capture_queries
from tidewheel.plans.capture.clients import RecordedClient, ServiceClient
from tidewheel.plans.capture.history import open_history
from tidewheel.plans.capture.jobs import (
    CaptureStore,
    capture_by_server,
    capture_strictly,
    run_capture_cycle,
)
from tidewheel.plans.capture.timelines import publish_gaps
from tidewheel.plans.capture.upkeep import copy_deduplicated
from tidewheel.plans.diffs import queries as diff_queries
from tidewheel.plans.diffs.checkouts import read_checkouts
from tidewheel.plans.diffs.prompts import (
    PASSES,
    TEMPLATE,
    draft_unit_tests,
    publish_reports,
)
from tidewheel.plans.diffs.text_models import HostedModel, echo_model
from tidewheel.plans.energy import queries as energy_queries
from tidewheel.plans.energy.conformance import conform_folder
from tidewheel.plans.energy.deliveries import from_folder
from tidewheel.plans.energy.medallion import Medallion
from tidewheel.plans.landing import queries as landing_queries
from tidewheel.plans.landing.ledger import ConversionStore
from tidewheel.plans.landing.loans import NUM_BUCKETS, convert_to_buckets
from tidewheel.plans.landing.sheet_tables import convert_workbooks
from tidewheel.plans.orders import queries as order_queries
from tidewheel.plans.orders.daily import BATCH_SIZE, publish_daily_batch
from tidewheel.plans.orders.documents import OrderTables, publish_documents
from tidewheel.plans.orders.printing import publish_print_layouts
from tidewheel.plans.storms import queries as storm_queries
from tidewheel.plans.storms.features import model_features
from tidewheel.plans.storms.model import load_model, save_model
from tidewheel.plans.storms.scorers import HostedScorer, ThresholdScorer
from tidewheel.plans.storms.scoring import (
    RECENT_WINDOW,
    evaluate_alerts,
    export_month_features,
    publish_recent_predictions,
    score_json_lines,
)
from tidewheel.plans.storms.training import (
    TrainingSet,
    filter_training_period,
    split_by_time,
    tune_l2,
)
from tidewheel.session import build_session, materialize, scratch_scope
from tidewheel.sinks.formats import overwrite_table
from tidewheel.sources.files import list_files
from tidewheel.sources.tables import read_table
from tidewheel.streaming import queries as streaming_queries
from tidewheel.streaming.archives import convert_arriving_archives
from tidewheel.streaming.capture import drop_refetched, ingest_replies, track_marks
from tidewheel.streaming.energy import track_fuel_share
from tidewheel.streaming.storms import label_storms

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    storm_queries,
    capture_queries,
    energy_queries,
    budget_queries,
    order_queries,
    landing_queries,
    diff_queries,
    streaming_queries,
]
STREAM_JOBS = {
    "ingest": ingest_replies,
    "dedup": drop_refetched,
    "marks": track_marks,
    "storm-labels": label_storms,
    "fuel-share": track_fuel_share,
    "archives": convert_arriving_archives,
}


def discover_queries() -> dict[str, Query]:
    """The public functions of all ``queries`` modules."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables, and show or store its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def capture(spark: SparkSession, args: Namespace) -> None:
    """Fetch new state changes into the monthly history below STORE."""
    store = CaptureStore(spark, args.store)
    if args.recording:
        client = RecordedClient(spark.read.parquet(args.recording))
    else:
        client = ServiceClient(spark, args.service["url"], args.service["api_keys"])
    if args.mode == "cycle":
        run_capture_cycle(
            store,
            client,
            args.now,
            args.first_start or datetime(args.now.year, args.now.month, 1),
        )
    else:
        {"daily": capture_by_server, "hourly": capture_strictly}[args.mode](
            store, client, args.now
        )


def dedup(spark: SparkSession, args: Namespace) -> None:
    """Copy a monthly history to TARGET without repeated rows. TARGET may be the source itself."""
    copy_deduplicated(
        open_history(spark, args.source), open_history(spark, args.target)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite in place the months of a history that lie in many small files."""
    open_history(spark, args.history).compact()


def gaps(spark: SparkSession, args: Namespace) -> None:
    """Replace WORKLIST by the stretches of history that a Parquet table of REPLIES shows as failed or unasked."""
    publish_gaps(spark.read.parquet(args.replies), args.worklist)


def train(spark: SparkSession, args: Namespace) -> None:
    """Tune the storm classifier on a Parquet export of incidents, and store it in REGISTRY under NAME."""
    features = materialize(
        model_features(spark.read.parquet(args.incidents)), "model-features"
    )
    data = TrainingSet.of(split_by_time(filter_training_period(features, args.anchor)))
    save_model(tune_l2(data).best_model(), args.registry, args.name)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Replace TARGET by the predictions of the stored model NAME for the last days of INCIDENTS."""
    features = materialize(
        model_features(spark.read.parquet(args.incidents)), "model-features"
    )
    model = load_model(args.registry, args.name)
    overwrite_table(
        publish_recent_predictions(features, model, span=timedelta(days=args.days)),
        args.target,
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Score INCIDENTS with the stored model NAME, and write the predictions and the outcomes per threshold."""
    features = model_features(spark.read.parquet(args.incidents))
    model = load_model(args.registry, args.name)
    overwrite_table(
        evaluate_alerts(features, model, f"{args.target}/predictions"),
        f"{args.target}/thresholds",
    )


def export_month(spark: SparkSession, args: Namespace) -> None:
    """Write the storm features of one MONTH, such as 2023-07, as the JSON Lines that the score command reads."""
    export_month_features(spark.read.parquet(args.incidents), args.month, args.target)


def score(spark: SparkSession, args: Namespace) -> None:
    """Add a scorer's prediction to JSON Lines of storm features. Without a scorer, this is a dry run."""
    score_json_lines(
        spark,
        args.source,
        args.target,
        HostedScorer(**args.endpoint) if args.endpoint else args.scorer,
    )


def energy(spark: SparkSession, args: Namespace) -> None:
    """Build the bronze, silver and gold layers below ROOT from a folder of yearly CSV files."""
    Medallion(spark, args.root, args.format, args.database).run(
        from_folder(spark, args.source)
    )


def conform(spark: SparkSession, args: Namespace) -> None:
    """Store the yearly CSV files of SOURCE under the types of its file EXEMPLAR, and report what does not fit."""
    overwrite_table(
        conform_folder(spark, args.source, args.exemplar, args.target),
        f"{args.target}/report",
    )


def budget(spark: SparkSession, args: Namespace) -> None:
    """Export the average weekly budget or forecast of the run date's fiscal period."""
    plans, calendar = (
        read_table(spark, args.data_dir, name)
        for name in ("category_budget", "fiscal_days")
    )
    export_extract(
        plans,
        calendar,
        args.target,
        args.run_date,
        args.indicator,
        args.formats,
        args.strict,
    )


def documents(spark: SparkSession, args: Namespace) -> None:
    """Write one XML document per measured work order: full, short as in the daily run, or for printing."""
    tables = OrderTables.read(spark, args.data_dir)
    if args.layout == "daily":
        publish_daily_batch(
            tables.orders, tables.specs, tables.records, args.target, args.batch_size
        )
    elif args.layout == "print":
        publish_print_layouts(tables, args.target, datetime.now(UTC))
    else:
        publish_documents(tables, args.target)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the files of a drop folder to Parquet, skipping those that the ledger lists already."""
    ConversionStore(spark, args.target).run(args.source)


def buckets(spark: SparkSession, args: Namespace) -> None:
    """Convert the zipped loan files below SOURCE to an all-text Parquet dataset, in buckets by lender."""
    convert_to_buckets(
        list_files(spark, args.source).where("file_path LIKE '%.zip'"),
        args.target,
        args.buckets,
    )


def workbooks(spark: SparkSession, args: Namespace) -> None:
    """Convert the workbooks below SOURCE to typed Parquet tables with named columns, one per sheet name."""
    convert_workbooks(
        list_files(spark, args.source).where("file_path LIKE '%.xlsx'"), args.target
    )


def unit_tests(spark: SparkSession, args: Namespace) -> None:
    """Have a hosted text model draft unit tests for every change in a tree of checkouts and their diffs."""
    model = HostedModel(**args.model)
    draft_unit_tests(
        read_checkouts(spark, args.checkouts),
        model,
        args.target,
        args.candidates,
        args.context_chars,
    )


def diff_reports(spark: SparkSession, args: Namespace) -> None:
    """Ask a text model for tests of every change in a tree of <repo>/source and <repo>/diff folders."""
    model = HostedModel(**args.model) if args.model else echo_model
    publish_reports(
        read_checkouts(spark, args.checkouts),
        model,
        args.target,
        args.template,
        args.passes,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Let a streaming job work off what has arrived in INBOX since its last run. Its tables lie below ROOT."""
    STREAM_JOBS[args.name](spark, args.inbox, args.root)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidewheel", description="PySpark jobs for operational data."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)

    def add(
        job: Callable[[SparkSession, Namespace], None], *positionals: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in positionals:
            command.add_argument(name, metavar=name.upper())
        return command

    command = add(query)
    command.add_argument(
        "name",
        metavar="NAME",
        choices=sorted(discover_queries()),
        help="one of: %(choices)s",
    )
    command.add_argument("data_dir", metavar="DATA_DIR")
    command.add_argument("--output", help="a new folder for the result as Parquet")

    command = add(capture, "store")
    command.add_argument(
        "--mode", choices=["cycle", "daily", "hourly"], default="cycle"
    )
    command.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=now,
        help="the end of the capture, in UTC",
    )
    command.add_argument(
        "--first-start",
        type=datetime.fromisoformat,
        help="where a cycle begins a new server; default: this month",
    )
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--service",
        type=_json_file,
        help='a JSON file with the "url" and the "api_keys"',
    )
    source.add_argument("--recording", help="a Parquet table of recorded replies")

    add(dedup, "source", "target")
    add(compact, "history")
    add(gaps, "replies", "worklist")

    command = add(train, "incidents", "registry", "name")
    command.add_argument(
        "--anchor",
        type=datetime.fromisoformat,
        default=now,
        help="train from 120 days before",
    )

    command = add(predict, "incidents", "registry", "name", "target")
    command.add_argument(
        "--days",
        type=float,
        default=RECENT_WINDOW.days,
        help="how far back from the latest incident",
    )

    add(evaluate, "incidents", "registry", "name", "target")
    add(export_month, "incidents", "month", "target")

    command = add(score, "source", "target")
    scorer = command.add_mutually_exclusive_group()
    scorer.add_argument(
        "--scorer",
        type=resolve_name,
        default=ThresholdScorer(),
        help="a module:callable",
    )
    scorer.add_argument(
        "--endpoint", type=_json_file, help='a JSON file with "url" and "headers"'
    )

    command = add(energy, "source", "root")
    command.add_argument("--format", default="parquet")
    command.add_argument("--database", default="energy")

    add(conform, "source", "exemplar", "target")

    command = add(budget, "data_dir", "target")
    command.add_argument("--run-date", type=date.fromisoformat, default=now.date())
    command.add_argument("--indicator", choices=[BUDGET, FORECAST], default=BUDGET)
    command.add_argument(
        "--format",
        dest="formats",
        nargs="+",
        default=["parquet"],
        help="one or more table formats",
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a null or overflowing field"
    )

    command = add(documents, "data_dir", "target")
    command.add_argument("--layout", choices=["full", "daily", "print"], default="full")
    command.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="for the daily layout; 0 means all",
    )

    add(convert, "source", "target")
    add(buckets, "source", "target").add_argument(
        "--buckets", type=int, default=NUM_BUCKETS
    )
    add(workbooks, "source", "target")

    command = add(unit_tests, "checkouts", "target")
    command.add_argument(
        "--model",
        type=_json_file,
        required=True,
        help='a JSON file with "url" and "headers"',
    )
    command.add_argument("--candidates", type=int, default=PASSES)
    command.add_argument(
        "--context-chars",
        type=int,
        help="cut each context to this length; default: whole",
    )

    command = add(diff_reports, "checkouts", "target")
    command.add_argument(
        "--model",
        type=_json_file,
        help='a JSON file with "url" and "headers"; default: dry run',
    )
    command.add_argument("--template", default=TEMPLATE)
    command.add_argument("--passes", type=int, default=PASSES)

    command = add(stream, "inbox", "root")
    command.add_argument("--job", dest="name", choices=STREAM_JOBS, required=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidewheel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_scope(spark):
        args.job(spark, args)


def _json_file(path: str) -> dict:
    """Settings with secrets come from a file, which keeps them out of the process list."""
    return json.loads(Path(path).read_text())
