"""Command-line interface, run with ``python -m tillhouse COMMAND`` or through ``spark-submit``.

Errors propagate and produce a non-zero exit status so that a scheduler can detect the failure.
"""

import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse import schemas
from tillhouse.operators.estimators import load_estimator
from tillhouse.operators.spelling import DEFAULT_CUTOFF, Menu
from tillhouse.plans import (
    cleaning,
    loading,
    review,
    scheduled,
    training,
    warehouse,
    weekly_revenue,
)
from tillhouse.plans.audit import LoadAudit
from tillhouse.plans.retry import retry_quarantine
from tillhouse.queries.catalog import discover_queries, describe_queries
from tillhouse.reports.dashboards import DASHBOARDS
from tillhouse.reports.revenue import ALL_BRANCHES, CHAIN_PREFIX
from tillhouse.reports.selection import PERIODS
from tillhouse.session import build_session
from tillhouse.sources.csv_tables import read_csv_by_header
from tillhouse.sources.landing import PullWindow
from tillhouse.sources.lists import ReferenceDataFolder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import DataFolder
from tillhouse.streaming import dedup, figures, files, weekly

Command = Callable[[SparkSession, Namespace], None]

_TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
_OPTIONS = {
    "landing": {"help": "folder of JSON batch files"},
    "lists": {
        "help": "folder with branch_registry.csv, state_regions.csv and menu_list.csv"
    },
    "input": {"help": "folder with the CSV tables sales.csv and expenses.csv"},
    "feed": {"help": "Parquet table of raw records"},
    "sales": {"help": "folder into which loaded sales arrive as Parquet files"},
    "data": {"help": "folder of Parquet tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "store": {"help": "folder for the stream's tables and checkpoint"},
    "processed": {"help": "folder of the JSON archive of cleaned records"},
    "model": {"help": "folder of the stored total estimator"},
    "output": {"help": "folder to write to"},
    "minutes": {"type": int, "help": "take only the files of the last so many minutes"},
    "since": {
        **_TIME,
        "help": "take only the files that landed at or after this time (UTC)",
    },
    "now": {**_TIME, "help": "the present (UTC), by default the clock's"},
    "typo-cutoff": {
        "type": float,
        "default": DEFAULT_CUTOFF,
        "help": "least similarity to fix",
    },
    "save": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "append to --output",
    },
    "strict": {
        "action": "store_true",
        "help": "roll back each batch that has a bad row",
    },
    "guard": {
        "action": "store_true",
        "help": "refuse a registry or menu that does not fit",
    },
    "sale-fixes": {
        "help": "CSV table of corrected sales, each with fix_seq and its row's place"
    },
    "expense-fixes": {"help": "CSV table of corrected expenses, laid out alike"},
    "expenses-only": {"action": "store_true", "help": "load only expenses"},
    "where": {"help": "SQL condition on the sales table"},
    "statement": {"help": "a query such as 'SELECT count(*) FROM wh_sales'"},
    "audience": {"choices": list(DASHBOARDS)},
    "branch": {"default": ALL_BRANCHES, "help": "a branch's full name"},
    "period": {"choices": PERIODS, "default": "All"},
    "chain-prefix": {
        "default": CHAIN_PREFIX,
        "help": "text to leave out of branch names",
    },
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "max-files": {"type": int, "help": "most files in one micro-batch"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; else catch up and end"
    },
}
_COMMANDS: dict[Command, tuple[list[str], list[str]]] = {}


def _register_command(
    required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, accepting the listed ``_OPTIONS``."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = required.split(), optional.split()
        return handler

    return register


@_register_command("landing lists", "output minutes since now typo-cutoff save")
def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean batch files, append them to the loader's CSV tables and write the run's reports."""
    if args.save and not args.output:
        raise SystemExit("give --output, or --no-save")
    run = cleaning.run_cleaning(
        spark,
        args.landing,
        ReferenceDataFolder(spark, args.lists),
        _get_pull_window(args),
        args.typo_cutoff,
        args.output if args.save else None,
        reports=cleaning.CleaningRun.PARTS,
    )
    _write_or_show(
        {
            name: getattr(run, name)
            for name in (["counters"] if args.save else run.PARTS)
        }
    )


@_register_command("feed lists output")
def quality_review(spark: SparkSession, args: Namespace) -> None:
    """Run all data quality checks on feed history, and write the findings and flagged sales."""
    feed = spark.read.schema(schemas.FEED).parquet(args.feed)
    _write_or_show(
        {
            "findings": review.run_review(
                feed, ReferenceDataFolder(spark, args.lists), args.output
            )
        }
    )


@_register_command("data warehouse")
def import_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from five existing Parquet tables without copying or changing them."""
    warehouse.import_warehouse(
        TableStore(spark, args.warehouse), DataFolder(spark, args.data)
    )


@_register_command("input warehouse", "lists output")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a load, and show or write its valid rows, quarantined rows and key conflicts."""
    warehouse_tables = (
        TableStore(spark, args.warehouse).draft().ensure(schemas.WAREHOUSE_TABLES)
    )
    reference_data = ReferenceDataFolder(spark, args.lists or args.input)
    sales, expenses = loading.read_cleaned(spark, args.input)
    staged = {"staged_sales": sales, "staged_expenses": expenses}
    audit = LoadAudit(
        {
            **warehouse_tables,
            **staged,
            **{name: reference_data[name] for name in schemas.REFERENCE_TABLES},
        }
    )
    results = {
        "valid_sales": audit.sales.valid,
        "valid_expenses": audit.expenses.valid,
        "quarantined_sales": audit.sales.quarantined,
        "quarantined_expenses": audit.expenses.quarantined,
        "rule_counts": audit.rule_counts,
        "key_conflicts": audit.key_conflicts,
        "orphans": audit.orphans,
        "unmatched_items": audit.unmatched_items,
    }
    _write_or_show(results, args.output)


@_register_command("input warehouse", "lists strict guard")
def load(spark: SparkSession, args: Namespace) -> None:
    """Validate cleaned CSV tables and atomically upsert them into the warehouse."""
    store = TableStore(spark, args.warehouse)
    reference_data = ReferenceDataFolder(spark, args.lists or args.input)
    loading.load_folder(store, args.input, reference_data, args.strict, args.guard)


@_register_command("warehouse", "sale-fixes expense-fixes lists output")
def retry(spark: SparkSession, args: Namespace) -> None:
    """Retry quarantined rows and rolled-back batches with fixes or updated reference data."""
    fixes = [
        path
        and read_csv_by_header(spark, path, schemas.TABLES[name], schemas.LOAD_POSITION)
        for name, path in (
            ("sale_fixes", args.sale_fixes),
            ("expense_fixes", args.expense_fixes),
        )
    ]
    store = TableStore(spark, args.warehouse)
    reference_data = args.lists and ReferenceDataFolder(spark, args.lists)
    _write_or_show(
        {"outcomes": retry_quarantine(store, *fixes, reference_data)}, args.output
    )


@_register_command(
    "landing lists warehouse processed", "minutes since now expenses-only"
)
def poll(spark: SparkSession, args: Namespace) -> None:
    """Clean, archive and load the batch files that landed since a cutoff, for scheduled runs."""
    store = TableStore(spark, args.warehouse)
    reference_data = ReferenceDataFolder(spark, args.lists)
    window = _get_pull_window(args) or PullWindow()
    if args.expenses_only:
        scheduled.poll_expenses(store, args.landing, reference_data, window)
    else:
        scheduled.run_scheduled(
            store, args.landing, reference_data, args.processed, window
        )


@_register_command("warehouse where")
def delete_sales(spark: SparkSession, args: Namespace) -> None:
    """Delete the sales that match a condition, cascading to their line items."""
    draft = TableStore(spark, args.warehouse).draft()
    warehouse.delete_sales(draft, expr(args.where))
    draft.publish()


@_register_command("warehouse")
def track_weekly_revenue(spark: SparkSession, args: Namespace) -> None:
    """Create a table of weekly revenue per branch that every subsequent load updates."""
    draft = TableStore(spark, args.warehouse).draft()
    weekly_revenue.track(draft)
    draft.publish()


@_register_command("audience warehouse", "branch period now chain-prefix output")
def report(spark: SparkSession, args: Namespace) -> None:
    """Show or write the tables of the branch, regional, operations or management dashboard."""
    tables = TableStore(spark, args.warehouse).snapshot()
    dashboard_cls = DASHBOARDS[args.audience]
    dashboard = dashboard_cls(
        tables, _resolve_now(args), args.period, args.branch, args.chain_prefix
    )
    _write_or_show(
        {name: getattr(dashboard, name) for name in dashboard_cls.PARTS}, args.output
    )


@_register_command("warehouse statement", "output")
def sql(spark: SparkSession, args: Namespace) -> None:
    """Show or write the result of a Spark SQL query over the published tables."""
    TableStore(spark, args.warehouse).snapshot().create_views()
    _write_or_show({"result": spark.sql(args.statement)}, args.output)


@_register_command("name data", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Show or write the result of a named query over a folder of Parquet tables."""
    _write_or_show(
        {args.name: discover_queries()[args.name](spark, args.data)}, args.output
    )


@_register_command("feed model")
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the total estimator on feed history and save it, unless a saved model exists."""
    training.load_or_train_estimator(
        spark.read.schema(schemas.FEED).parquet(args.feed), args.model
    )


@_register_command("landing store", "max-files every")
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each landing file's records to the tables for sales, expenses and other records."""
    store = TableStore(spark, args.store)
    files.start_ingest(
        store, args.landing, args.max_files, args.every
    ).awaitTermination()


@_register_command("landing lists warehouse processed", "model max-files every")
def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Clean, archive and load batch files as they land."""
    files.start_clean_and_load(
        TableStore(spark, args.warehouse),
        args.landing,
        ReferenceDataFolder(spark, args.lists),
        args.processed,
        load_estimator(spark, args.model) if args.model else None,
        args.max_files,
        args.every,
    ).awaitTermination()


@_register_command("landing model store", "max-files every")
def stream_scoring(spark: SparkSession, args: Namespace) -> None:
    """Impute the missing totals of landing files with the saved model."""
    store = TableStore(spark, args.store)
    model = load_estimator(spark, args.model)
    files.start_scoring(
        store, args.landing, model, args.max_files, args.every
    ).awaitTermination()


@_register_command("feed store", "every")
def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the feed, keeping the first record for each transaction and expense."""
    feed = spark.readStream.schema(schemas.FEED).parquet(args.feed)
    dedup.start_dedup(
        TableStore(spark, args.store), feed, args.every
    ).awaitTermination()


@_register_command("feed store", "every")
def stream_weekly_revenue(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update weekly revenue from the raw feed."""
    feed = spark.readStream.schema(schemas.FEED).parquet(args.feed)
    weekly.start_weekly_revenue(
        TableStore(spark, args.store), feed, args.every
    ).awaitTermination()


@_register_command("feed lists store", "every")
def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each branch's daily counts of sales with data quality issues."""
    feed = spark.readStream.schema(schemas.FEED).parquet(args.feed)
    store = TableStore(spark, args.store)
    menu = Menu.of(ReferenceDataFolder(spark, args.lists)["menu_list"])
    figures.start_branch_quality(store, feed, menu, args.every).awaitTermination()


@_register_command("sales warehouse store", "every")
def stream_daily_revenue(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update daily revenue per region."""
    sales = spark.readStream.schema(schemas.SALES).parquet(args.sales)
    branches = TableStore(spark, args.warehouse).snapshot()["wh_branches"]
    store = TableStore(spark, args.store)
    figures.start_daily_revenue(store, sales, branches, args.every).awaitTermination()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Clean, load and report sales on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, (required, optional) in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=describe_queries() if handler is query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _resolve_now(args: Namespace) -> datetime:
    return args.now or datetime.now(UTC)


def _get_pull_window(args: Namespace) -> PullWindow | None:
    if args.minutes is not None and args.since:
        raise SystemExit("give --minutes or --since, not both")
    if args.minutes is not None:
        return PullWindow.look_back(_resolve_now(args), args.minutes)
    return PullWindow(args.since) if args.since else None


def _write_or_show(results: Mapping[str, DataFrame], folder: str | None = None) -> None:
    """Write each result in full to a new Parquet table in ``folder``, or show its first rows."""
    for name, df in results.items():
        if folder:
            df.write.parquet(f"{folder}/{name}.parquet")
        else:
            print(name)
            df.show(50, truncate=False)
