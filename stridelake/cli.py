"""Build, maintain, stream and query the zones."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.audits.json_feeds import PREVIEW_RECORDS, infer_schemas
from stridelake.audits.stored_zones import count_rule_violations
from stridelake.feeds import ACCELEROMETER, CUSTOMER, FEEDS, STEP_TRAINER
from stridelake.plans import customer_updates
from stridelake.plans.ingest import JsonLanding, tabulate
from stridelake.plans.publishing import define_raw_feed
from stridelake.plans.refresh import ZONES, refresh
from stridelake.queries import all_queries
from stridelake.session import build_session, configured, shuffle_partition_conf
from stridelake.sources.catalog import Database
from stridelake.sources.files import Folder
from stridelake.sources.json_lines import read_lines, parse_records
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from stridelake.sources.scratch import temporary_scratch
from stridelake.streaming import activity, detection, ingest, zones
from stridelake.streaming.runner import StreamRunner
from stridelake.streaming.sources import rate_limited_reader, read_json_stream

# Each streaming job, the feeds that it watches, and the batch zones that it takes customers from.
_STREAMS = {
    "customer_trusted": (zones.keep_customers_trusted, [CUSTOMER], []),
    "accelerometer_trusted": (
        zones.pass_trusted_motion,
        [ACCELEROMETER],
        ["customer_trusted"],
    ),
    "customer_curated": (
        zones.admit_curated_customers,
        [ACCELEROMETER],
        ["customer_trusted"],
    ),
    "step_trainer_trusted": (
        zones.pass_new_steps,
        [STEP_TRAINER],
        ["customer_curated"],
    ),
    "machine_learning_curated": (
        zones.pair_streams,
        [STEP_TRAINER, ACCELEROMETER],
        ["customer_curated"],
    ),
    "activity_minutes": (activity.track_minutes, [ACCELEROMETER], ["customer_trusted"]),
    "device_sessions": (activity.track_device_sessions, [STEP_TRAINER], []),
    "step_detections": (
        detection.detect_steps,
        [STEP_TRAINER, ACCELEROMETER],
        ["customer_curated"],
    ),
}
_OPTIONS = {
    "--json": {
        "help": "folder with a subfolder of JSON files per feed, or a path in which {feed} stands for its name"
    },
    "--tables": {"help": "folder of Parquet landing tables"},
    "--updates": {
        "help": "folder of JSON files with a later batch of customer records"
    },
    "--lake": {"help": "folder of the stored tables"},
    "--format": {
        "choices": ["json", "parquet"],
        "default": "json",
        "help": "of the zones",
    },
    "--only": {
        "nargs": "+",
        "choices": ZONES,
        "default": ZONES,
        "metavar": "ZONE",
        "help": ", ".join(ZONES),
    },
    "--resume": {
        "action": "store_true",
        "help": "keep the zones that the last refresh finished",
    },
    "--database": {"help": "register the zones in this database"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--out": {"help": "new folder to write the result to, as Parquet"},
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print if there is no --out",
    },
}


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        rows.write.parquet(args.out)
    else:
        rows.show(args.show, truncate=60)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show five records of each JSON feed, and the fields that the whole feed really has."""
    for feed in FEEDS:
        lines = read_lines(spark.read, feed.folder_in(args.json))
        parse_records(lines, feed.schema).show(PREVIEW_RECORDS, truncate=40)
        fields = infer_schemas(lines.withColumn("feed", F.lit(feed.name)))
        fields.orderBy(F.desc("present_count"), "field_name").show(truncate=40)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the zones from the landing feeds."""
    lake = Lake(spark, args.lake, args.format)
    landing = (
        JsonLanding(spark, args.json)
        if args.json
        else LandingTables(spark, args.tables)
    )
    database = (
        Database(spark, args.database, lake.path("_database"))
        if args.database
        else None
    )
    refresh(landing, lake, only=args.only, resume=args.resume, database=database)


def _tabulate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the JSON feeds into new Parquet landing tables, for queries and updates."""
    tabulate(args.json, LandingTables(spark, args.tables), args.updates)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the customer updates to the stored zones."""
    lake = Lake(spark, args.lake)
    landing = LandingTables(spark, args.tables)
    trusted = lake.stored("customer_trusted")
    updates = landing.customer_updates()
    if args.step == "merge":
        customer_updates.upsert_customers(trusted, updates)
    elif args.step == "backfill":
        readings = landing.records(ACCELEROMETER)
        customer_updates.backfill_readings(
            lake.stored("accelerometer_trusted"), readings, trusted.read()
        )
    else:
        withdrawn = customer_updates.withdrawn_emails(
            landing.records(CUSTOMER), updates
        )
        customer_updates.purge(lake, withdrawn).show(truncate=False)
        if remaining := [
            folder for name in ZONES for folder in lake.stored(name).unused_folders()
        ]:
            raise SystemExit(
                "\n".join(
                    [
                        "The erasure is incomplete until these folders are deleted:",
                        *remaining,
                    ]
                )
            )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables below <lake>/live current as JSON files land."""
    lake = Lake(spark, args.lake, args.format)
    runner = StreamRunner(lake)
    for name in dict.fromkeys(args.jobs):
        if name == "records":
            for feed in FEEDS:
                ingest.ingest_lines(
                    runner,
                    read_lines(rate_limited_reader(spark), feed.folder_in(args.json)),
                    feed,
                )
        else:
            job, feeds, known = _STREAMS[name]
            streams = (
                read_json_stream(spark, feed.folder_in(args.json), feed)
                for feed in feeds
            )
            job(runner, *streams, *(lake.zone(zone).read() for zone in known))
    runner.run(args.every)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the stored zones and the landing feeds in a database, and run SQL there."""
    lake = Lake(spark, args.lake)
    database = Database(spark, args.database, lake.path("_database"))
    for name in ZONES:
        if lake.zone(name).exists():
            database.point_at(name, lake.zone(name))
    for feed in FEEDS if args.json else ():
        define_raw_feed(database, feed, feed.folder_in(args.json))
    _write_or_show(database.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over the landing tables."""
    query = all_queries()[args.name]
    if args.lake and "lake_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} works on the landing tables alone")
    _write_or_show(
        query(spark, args.tables, **({"lake_dir": args.lake} if args.lake else {})),
        args,
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test the stored zones against their rules, and fail if any row breaks one."""
    broken = (
        count_rule_violations(Lake(spark, args.lake))
        .filter("broken_rows > 0")
        .collect()
    )
    if broken:
        raise SystemExit(
            "\n".join(
                f"{zone}: {rows} rows break {rule}" for zone, rule, rows in broken
            )
        )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite tables that have grown by many small loads. Stop the jobs that write them first."""
    lake = Lake(spark, args.lake)
    for name in args.names:
        lake.stored(name).compact()


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that tables no longer need. Don't delete them while a job is writing there."""
    lake = Lake(spark, args.lake)
    for name in args.names or ZONES:
        for folder in lake.table(name).unused_folders():
            print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for flag in (*required, *optional):
            options.add_argument(flag, required=flag in required, **_OPTIONS[flag])
        return options

    command(_preview, "--json")
    refreshing = command(
        _refresh, "--lake", optional=["--format", "--only", "--resume", "--database"]
    )
    source = refreshing.add_mutually_exclusive_group(required=True)
    for flag in ("--json", "--tables"):
        source.add_argument(flag, **_OPTIONS[flag])
    command(_tabulate, "--json", "--tables", optional=["--updates"])
    command(_update, "--tables", "--lake").add_argument(
        "step", choices=["merge", "backfill", "purge"]
    )
    streaming = command(_stream, "--json", "--lake", optional=["--format", "--every"])
    streaming.add_argument("jobs", nargs="+", choices=["records", *_STREAMS])
    sql = command(_sql, "--lake", optional=["--json", "--database", "--out", "--show"])
    sql.add_argument("statement")
    sql.set_defaults(database="stridelake")
    query = command(_query, "--tables", optional=["--lake", "--out", "--show"])
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    command(_check, "--lake")
    command(_compact, "--lake").add_argument(
        "names", nargs="+", help="tables, such as live/accelerometer_records"
    )
    command(_unused, "--lake").add_argument(
        "names", nargs="*", help="tables; the five zones if none is given"
    )
    commands.add_parser("list", help="Print the named queries.")
    return parser


def _input_folders(args: argparse.Namespace) -> list[str]:
    given = vars(args)
    if given.get("json"):
        return [feed.folder_in(args.json) for feed in FEEDS]
    return [given.get("tables") or args.lake]


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridelake").setLevel(logging.INFO)
    spark, sizing = build_session(), {}
    # What has landed so far says nothing about the size of a stream's batches.
    if args.command != "stream":
        sizing = shuffle_partition_conf(
            spark,
            sum(Folder(spark, folder).total_bytes() for folder in _input_folders(args)),
        )
    with configured(spark, sizing), temporary_scratch():
        args.run(spark, args)
