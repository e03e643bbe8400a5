"""The command line: one subcommand for each kind of job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyway.plans.clickstream import jobs as clickstream
from tallyway.plans.clickstream.etl import EventLoader
from tallyway.plans.clickstream.events import DayRange
from tallyway.plans.clickstream.exports import EXPORTED_METRICS, ReportingDatabase
from tallyway.plans.feed.jobs import apply_actions
from tallyway.plans.files import jobs as files
from tallyway.plans.keyed import jobs as keyed
from tallyway.plans.traffic import jobs as traffic
from tallyway.plans.traffic.reports import TrafficInputs
from tallyway.queries import all_queries
from tallyway.session import build_session
from tallyway.sources.jdbc import URL_SETTING, Database
from tallyway.sources.tables import SCHEMAS, read_tables
from tallyway.sources.warehouse import Warehouse
from tallyway.streaming import topics
from tallyway.streaming.counts import RunningWordCount, WindowedSum, WindowedWordCount
from tallyway.streaming.events import HourlyActivity, OrderPayments, VisitorSessions
from tallyway.streaming.roads import MonitorSpeed, Watchlist
from tallyway.streaming.sources import open_records, parquet_stream

TEXT_JOBS = {
    "word-count": files.run_word_count,
    "clean-web-log": files.run_web_log_clean,
    "phone-totals": files.run_phone_totals,
    "phone-totals-by-prefix": files.run_phone_totals_by_prefix,
    "phone-ranking": files.run_phone_ranking,
}
RECORD_STREAMS = {
    "archive": topics.TopicArchive,
    "monitor-speed": MonitorSpeed,
    "watchlist": Watchlist,
    "word-count": WindowedWordCount,
    "sliding-word-count": partial(
        WindowedWordCount, length="6 seconds", slide="3 seconds"
    ),
    "running-word-count": RunningWordCount,
    "sum": WindowedSum,
}
EVENT_STREAMS = {
    "hourly-activity": HourlyActivity,
    "sessions": VisitorSessions,
    "payments": OrderPayments,
}


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.location)


def _create_database(spark: SparkSession) -> Database:
    return Database(spark.conf.get(URL_SETTING))


def _create_event_loader(spark: SparkSession, args: Namespace) -> EventLoader:
    return EventLoader(
        _create_warehouse(spark, args),
        args.logs,
        *read_tables(spark, args.data, "ip_ranges", "ua_rules"),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them as Parquet."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _load_traffic(spark: SparkSession, args: Namespace) -> None:
    """Replace the passage and camera tables with the content of tab-separated files."""
    traffic.load_traffic_files(
        _create_warehouse(spark, args), args.passages, args.cameras
    )


def _task(spark: SparkSession, args: Namespace) -> None:
    """Run one traffic task, or all tasks of a type, and store the reports."""
    warehouse = _create_warehouse(spark, args)
    inputs = TrafficInputs.read(spark, args.data)
    if args.loaded:
        inputs = inputs.with_loaded_files(warehouse)
    if args.from_database:
        inputs = inputs.with_database(_create_database(spark))
    options = {"seed": args.seed} if args.type == "extract" else {}
    if not traffic.TASK_JOBS[args.type](inputs, warehouse, args.task_id, **options):
        raise SystemExit(
            f"nothing was written: no such {args.type} task gives all its parameters"
        )


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Load daily folders of tracker logs into the event table."""
    _create_event_loader(spark, args).load(args.days)


def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the log folders that are not finished yet, and refresh all statistics of the days they touch."""
    clickstream.run_nightly(_create_event_loader(spark, args))


def _statistic(spark: SparkSession, args: Namespace) -> None:
    """Compute a statistic from the event table and upsert it."""
    warehouse = _create_warehouse(spark, args)
    events = (
        spark.read.parquet(args.events) if args.events else warehouse.read("eventlog")
    )
    clickstream.run_statistic(warehouse, args.name, events, args.days)


def _text(spark: SparkSession, args: Namespace) -> None:
    """Run a job from a folder of text files to a new folder."""
    TEXT_JOBS[args.name](spark, args.input, args.output)


def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert tab-separated records into a keyed table."""
    keyed.bulk_load(
        _create_warehouse(spark, args),
        args.input,
        args.table,
        args.family,
        args.qualifiers,
    )


def _merge_cells(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of writes into a versioned keyed table."""
    table = keyed.VersionedTable(
        _create_warehouse(spark, args), args.table, args.max_versions
    )
    table.merge(_read_parquet(spark, "cell_calls", args.input))


def _sync_cells(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of writes and deletes into a keyed table that keeps all versions."""
    keyed.SyncedTable(_create_warehouse(spark, args), args.table).merge(
        _read_parquet(spark, "cell_calls", args.input)
    )


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of posts, follows and unfollows to the microblog's tables."""
    apply_actions(
        _create_warehouse(spark, args), _read_parquet(spark, "feed_actions", args.input)
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish Parquet rows as tab-separated records to a broker's topic, or to a table that stands in for it."""
    rows = spark.read.parquet(args.input)
    fields = [name for name in rows.columns if name != args.id]
    messages = topics.to_messages(
        rows, args.id, fields, args.partitions, args.key, args.partition
    )
    if args.kafka:
        print(topics.send_to_kafka(messages, args.kafka, args.topic, args.partitions))
    else:
        print(
            topics.send_to_table(messages, _create_warehouse(spark, args), args.topic)
        )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy a stored table's rows to a relational database, in place of those exported before."""
    rows = _create_warehouse(spark, args).read(args.table)
    _create_database(spark).replace_rows(rows.filter(args.where), args.table, args.key)


def _export_stats(spark: SparkSession, args: Namespace) -> None:
    """Upsert the user and browser statistics of some days into a relational database."""
    events = _create_warehouse(spark, args).read("eventlog")
    ReportingDatabase(spark, _create_database(spark)).export(
        events, args.days, args.metrics
    )


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a stored table that housekeeping may remove while no writer is running."""
    for folder in (
        _create_warehouse(spark, args).existing_table(args.table).superseded_folders()
    ):
        print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, continuing from its checkpoint."""
    warehouse = _create_warehouse(spark, args)
    table = args.table or args.name.replace("-", "_")
    if args.name in EVENT_STREAMS:
        stream = parquet_stream(spark, args.source, SCHEMAS["eventlog"])
    else:
        stream = open_records(spark, args.source, *args.topics)
    job = (RECORD_STREAMS | EVENT_STREAMS)[args.name](warehouse, table)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    job.start(stream, **trigger).awaitTermination()
    if args.output:
        job.result().write.parquet(args.output)


def _read_parquet(spark: SparkSession, schema: str, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema]).parquet(folder)


def build_parser() -> ArgumentParser:
    """The parser for all subcommands."""
    data, store, days = (ArgumentParser(add_help=False) for _ in range(3))
    data.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )
    store.add_argument(
        "--database", required=True, help="catalog database for the stored tables"
    )
    store.add_argument(
        "--location", help="where to put the database if it has to be created"
    )
    days.add_argument("--first-day", help="yyyy-MM-dd; by default yesterday")
    days.add_argument("--last-day", help="yyyy-MM-dd; by default the first day")

    parser = ArgumentParser(prog="tallyway")
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(
        run: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    command = add(_query, data)
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("--output", help="new folder for the result")

    command = add(_load_traffic, store)
    command.add_argument("passages", help="folder of passage files")
    command.add_argument("cameras", help="folder of camera registry files")

    command = add(_task, data, store)
    command.add_argument("type", choices=traffic.TASK_JOBS)
    command.add_argument("--task-id", type=int)
    command.add_argument(
        "--seed", type=int, default=0, help="of the draw in extract tasks"
    )
    command.add_argument(
        "--loaded",
        action="store_true",
        help="use the passages and cameras of load-traffic",
    )
    command.add_argument(
        "--from-database",
        action="store_true",
        help=f"take tasks and areas from {URL_SETTING}",
    )

    add(_etl, data, store, days).add_argument(
        "logs", help="folder of the daily log folders"
    )
    add(_nightly, data, store).add_argument(
        "logs", help="folder of the daily log folders"
    )

    command = add(_statistic, store, days)
    command.add_argument("name", choices=clickstream.STATISTICS)
    command.add_argument(
        "--events", help="Parquet events to read instead of the database's event table"
    )

    command = add(_text)
    command.add_argument("name", choices=TEXT_JOBS)
    command.add_argument("input")
    command.add_argument("output")

    command = add(_bulk_load, store)
    command.add_argument("input")
    command.add_argument("table")
    command.add_argument("--family", default="info")
    command.add_argument("--qualifiers", nargs="+", default=["name", "color"])

    command = add(_merge_cells, store)
    command.add_argument("input", help="Parquet calls")
    command.add_argument("table")
    command.add_argument(
        "--max-versions", type=int, default=2, help="for a table that has to be created"
    )

    command = add(_sync_cells, store)
    command.add_argument("input", help="Parquet calls")
    command.add_argument("table")

    add(_feed, store).add_argument("input", help="Parquet actions")

    command = add(_publish, store)
    command.add_argument("input")
    command.add_argument("topic")
    command.add_argument(
        "--id", required=True, help="a unique integer column; all others form the value"
    )
    command.add_argument("--key", help="the column that decides the partition")
    command.add_argument("--partitions", type=int, default=3)
    command.add_argument("--partition", type=int, help="send everything to this one")
    command.add_argument("--kafka", metavar="SERVERS")

    command = add(_export, store)
    command.add_argument(
        "table", help=f"goes to the database in the setting {URL_SETTING}"
    )
    command.add_argument(
        "--where",
        default="true",
        help="an SQL condition, such as task_id = 7; needs --key",
    )
    command.add_argument(
        "--key",
        nargs="+",
        default=[],
        help="replace only rows with the same values in these",
    )

    command = add(_export_stats, store, days)
    command.add_argument(
        "--metrics", nargs="+", choices=EXPORTED_METRICS, default=EXPORTED_METRICS
    )

    add(_superseded, store).add_argument("table")

    command = add(_stream, store)
    command.add_argument("name", choices=RECORD_STREAMS | EVENT_STREAMS)
    command.add_argument(
        "source",
        help="kafka://servers, socket://host:port, text:folder or a folder of Parquet",
    )
    command.add_argument("--topics", nargs="+", default=[])
    command.add_argument("--table", help="name of the result; by default the job's")
    command.add_argument("--every", default="5 seconds", help="time between batches")
    command.add_argument(
        "--once", action="store_true", help="work off what has arrived, then stop"
    )
    command.add_argument(
        "--output", help="with --once: new folder for the result so far"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "export" and args.where != "true" and not args.key:
        parser.error("--where needs --key, or the export would replace the whole table")
    if "first_day" in args:
        try:
            args.days = DayRange.of(args.first_day, args.last_day)
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyway").setLevel(logging.INFO)
    # Stored tables have to outlive the application, which Spark's default in-memory catalog does not.
    catalog = {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
    args.run(
        SparkSession.getActiveSession()
        or build_session(f"tallyway {args.command}", args.cores, catalog),
        args,
    )
    return 0
