"""The command line: ``python -m cartage COMMAND``."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartage import catalog
from cartage.plans import generation, layout
from cartage.plans.erasure import erase_customers
from cartage.plans.inspection import inspect_lake
from cartage.plans.lakehouse import run_batch
from cartage.plans.nightly import apply_deliveries
from cartage.plans.publishing import publish_readings
from cartage.plans.star import load_star_schema
from cartage.runtime import build_session, remove_scratch_folders, run_concurrently
from cartage.sources import files
from cartage.sources.lake import Lake
from cartage.sources.payloads import encode_events
from cartage.sources.synthetic import generate_live_events
from cartage.sources.topic import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from cartage.streaming import kpis
from cartage.streaming.kpi_upkeep import compact_history

Options = argparse.Namespace

_DISPLAY_ROWS = 20


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own, and remove the scratch tables that it made."""
    options = parse_args(arguments)
    if options.command is jobs:
        jobs()
        return
    with build_session(
        dict(options.conf), f"cartage {options.command.__name__}"
    ) as spark:
        try:
            options.command(spark, options)
        finally:
            for stream in spark.streams.active:
                stream.stop()
            remove_scratch_folders(spark)


def generate(spark: SparkSession, options: Options) -> None:
    """Write invented sales (CSV), customers (JSON lines) and truck readings (XML) to a raw folder."""
    seed, now = options.seed, options.run_time
    sales, customers, readings = (
        f"{options.raw_dir}/{source}"
        for source in (
            files.SALES_SOURCE,
            files.CUSTOMER_SOURCE,
            files.TELEMETRY_SOURCE,
        )
    )
    run_concurrently(
        spark,
        lambda: generation.write_sales_source(
            spark, options.sales, seed, now.date(), sales
        ),
        lambda: generation.write_customer_source(
            spark, options.customers, seed, customers
        ),
        lambda: generation.write_telemetry_source(
            spark, options.readings, seed, now, readings
        ),
    )
    print("Wrote", sales, customers, readings, sep="\n  ")


def batch(spark: SparkSession, options: Options) -> None:
    """Rebuild the bronze, silver and gold tables from a raw folder, and export the marts as CSV."""
    lake = Lake(spark, options.lake_dir)
    result = run_batch(options.raw_dir, lake, options.export_dir)
    for name, rows in result.previews.items():
        _show(name, rows)
    _show("Control totals", result.totals)


def merge(spark: SparkSession, options: Options) -> None:
    """Merge the delivered sales, customers and readings of a data folder, and update marts and extracts."""
    apply_deliveries(
        options.data_dir, Lake(spark, options.lake_dir), options.export_dir
    )


def erase(spark: SparkSession, options: Options) -> None:
    """Remove the customers in a Parquet table with the column id_cliente from the lake's tables and extracts."""
    left = erase_customers(
        spark.read.parquet(options.ids),
        Lake(spark, options.lake_dir),
        options.export_dir,
    )
    if left:
        print(
            "To complete the erasure, remove these folders of replaced files:",
            *left,
            sep="\n",
        )


def star(spark: SparkSession, options: Options) -> None:
    """Load the lake's silver sales and customers into a fact table and its dimensions."""
    lake = Lake(spark, options.lake_dir)
    sales, customers = (
        lake.table(name).read()
        for name in (layout.SILVER_SALES, layout.SILVER_CUSTOMERS)
    )
    _show(layout.GOLD_SALES_FACTS, load_star_schema(lake, sales, customers))


def publish(spark: SparkSession, options: Options) -> None:
    """Send truck events to the topic: a lake's stored readings, or invented reports of the last minute."""
    if options.lake_dir:
        publish_readings(
            Lake(spark, options.lake_dir).table(layout.SILVER_TELEMETRY).read(),
            _build_topic(options),
        )
    else:
        events = generate_live_events(
            spark, options.invent, options.seed, options.run_time
        )
        _build_topic(options).publish(encode_events(events))


def live(spark: SparkSession, options: Options) -> None:
    """Turn the topic into snapshots of the fleet's figures: in the lake, as CSV and on the screen."""

    def show_board(snapshot: DataFrame) -> None:
        _show("Fleet figures", kpis.build_dispatch_board(snapshot), kpis.BOARD_ROWS)

    records = _build_topic(options).stream(spark)
    lake = Lake(spark, options.lake_dir)
    kpis.start_snapshots(
        records, lake, options.export_dir, options.every, show_board
    ).awaitTermination()


def follow(spark: SparkSession, options: Options) -> None:
    """Keep one of the other live tables current from the topic."""
    start = catalog.LIVE_TABLES[options.table]
    start(
        _build_topic(options).stream(spark),
        Lake(spark, options.lake_dir),
        options.every,
    ).awaitTermination()


def compact(spark: SparkSession, options: Options) -> None:
    """Shrink the history of snapshots to a table with one current row per window and zone."""
    _show(layout.GOLD_KPI_CURRENT, compact_history(Lake(spark, options.lake_dir)))


def tables(spark: SparkSession, options: Options) -> None:
    """Inspect a lake: tell which of the main tables exist, count their rows and preview them."""
    inspection = inspect_lake(Lake(spark, options.lake_dir))
    for name, rows in inspection.previews.items():
        _show(name, rows)
    _show("Tables", inspection.report)


def unused(spark: SparkSession, options: Options) -> None:
    """List the folders that the lake's tables no longer need, for a retention job to remove."""
    for table in Lake(spark, options.lake_dir).tables_in(*layout.LAYERS).values():
        for folder in table.unused_folders():
            print(folder)


def sql(spark: SparkSession, options: Options) -> None:
    """Query a lake in Spark SQL. The table gold/clientes is the view gold_clientes, and so on."""
    lake = Lake(spark, options.lake_dir)
    for name, table in lake.tables_in(*layout.LAYERS).items():
        table.read().createOrReplaceTempView(name.replace("/", "_"))
    for view, (pieces, read) in catalog.LIVE_VIEWS.items():
        if lake.table(pieces).exists():
            read(lake).createOrReplaceTempView(view)
    _show(options.statement, spark.sql(options.statement))


def report(spark: SparkSession, options: Options) -> None:
    """Compute a report from the lake's stored tables, and store it as the table reports/NAME."""
    lake = Lake(spark, options.lake_dir)
    compute = catalog.REPORTS[options.name]
    rows = compute(
        *(lake.table(name).read() for name in catalog.REPORT_INPUTS[compute])
    )
    _show(options.name, lake.table(f"{layout.REPORTS}/{options.name}").replace(rows))


def run(spark: SparkSession, options: Options) -> None:
    """Run a job on a data folder of raw Parquet tables. With a lake, its result is kept as results/NAME."""
    job = catalog.JOBS[options.name]
    folders = {"lake_dir": options.lake_dir, "export_dir": options.export_dir}
    taken = {
        name: folder
        for name, folder in folders.items()
        if name in inspect.signature(job).parameters
    }
    rows = job(spark, options.data_dir, **taken)
    if options.lake_dir:
        rows = (
            Lake(spark, options.lake_dir)
            .table(f"{layout.RESULTS}/{options.name}")
            .replace(rows)
        )
    _show(options.name, rows)


def jobs() -> None:
    """List what the commands run, report and follow can do."""
    for subject, listed in catalog.JOBS_BY_SUBJECT.items():
        _print_listing(f"run: {subject}", {job.__name__: job for job in listed})
    _print_listing("report", catalog.REPORTS)
    _print_listing("follow", catalog.LIVE_TABLES)


def parse_args(arguments: Sequence[str] | None) -> Options:
    """The options of a command line; ``command`` is the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="cartage",
        description="A lakehouse for a retail chain and its truck fleet.",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *positional: str, **named: Sequence[str]
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for name, choices in named.items():
            own.add_argument(
                name,
                choices=choices,
                metavar=name,
                help="one of those that the command jobs lists",
            )
        for name in positional:
            own.add_argument(name)
        return own

    generating = _add_seed_args(add(generate, "raw_dir"))
    for name, size in {
        "--sales": 1_000_000,
        "--customers": 10_000,
        "--readings": 500,
    }.items():
        generating.add_argument(
            name,
            type=int,
            default=size,
            metavar="N",
            help="rows to write (default %(default)s)",
        )
    add(batch, "raw_dir", "lake_dir", "export_dir")
    add(merge, "data_dir", "lake_dir", "export_dir")
    add(erase, "ids", "lake_dir", "export_dir")
    add(star, "lake_dir")
    origin = _add_seed_args(_add_topic_args(add(publish))).add_mutually_exclusive_group(
        required=True
    )
    origin.add_argument(
        "--lake", dest="lake_dir", help="replay the silver telemetry of this lake"
    )
    origin.add_argument(
        "--invent", type=int, metavar="N", help="invent this many reports"
    )
    _add_rate_args(_add_topic_args(add(live, "lake_dir", "export_dir")))
    _add_rate_args(
        _add_topic_args(add(follow, "lake_dir", table=list(catalog.LIVE_TABLES)))
    )
    add(compact, "lake_dir")
    add(tables, "lake_dir")
    add(unused, "lake_dir")
    add(sql, "lake_dir", "statement")
    add(report, "lake_dir", name=list(catalog.REPORTS))
    running = add(run, "data_dir", name=list(catalog.JOBS))
    running.add_argument(
        "--lake",
        dest="lake_dir",
        help="where tables are kept; without it, none outlives the run",
    )
    running.add_argument(
        "--export",
        dest="export_dir",
        help="where files are kept, for jobs that write some",
    )
    add(jobs)
    return parser.parse_args(arguments)


def _add_seed_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    now = datetime.datetime.now(datetime.UTC)
    time = datetime.datetime.fromisoformat
    parser.add_argument(
        "--seed",
        type=int,
        default=generation.DEFAULT_SEED,
        help="the same seed gives the same rows",
    )
    parser.add_argument(
        "--run-time",
        type=time,
        default=now,
        help="when the invented data ends, in UTC (default now)",
    )
    return parser


def _add_topic_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--servers", help="the Kafka brokers, as HOST:PORT")
    place.add_argument(
        "--folder", help="a folder of message files, in place of a broker"
    )
    parser.add_argument(
        "--topic",
        default=DEFAULT_TOPIC,
        help="the topic on the brokers (default %(default)s)",
    )
    return parser


def _add_rate_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--every",
        default=kpis.SNAPSHOT_INTERVAL,
        help="the time between batches (default %(default)s)",
    )
    pace.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="take what has arrived, then end",
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _build_topic(options: Options) -> Topic:
    return (
        KafkaTopic(options.servers, options.topic)
        if options.servers
        else FolderTopic(options.folder)
    )


def _show(title: str, rows: DataFrame, size: int = _DISPLAY_ROWS) -> None:
    print(title)
    rows.show(size, truncate=False)


def _print_listing(title: str, listed: Mapping[str, Callable]) -> None:
    print(title)
    for name, job in listed.items():
        print(f"  {name:28} {catalog.get_description(job)}")
    print()
