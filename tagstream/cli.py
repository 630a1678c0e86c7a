"""Command-line interface: ``python -m tagstream``, or ``spark-submit`` with ``__main__.py``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagstream.operators import maintenance
from tagstream.operators.snapshot import DAY_COLUMNS, replay_snapshots
from tagstream.plans.index import all_plans
from tagstream.session import build_session
from tagstream.sources.archive import Archive
from tagstream.sources.catalog import Table, read_table
from tagstream.sources.feed import Feed
from tagstream.streaming import monitors
from tagstream.streaming.dedup import start_dedup
from tagstream.streaming.ingest import Ingest, IngestConfig
from tagstream.streaming.latest_values import follow_latest_values, load_latest
from tagstream.streaming.snapshots import snapshot_job
from tagstream.streaming.window_averages import start_window_averages

_HELP = {
    "archive": "the folder of the hourly Parquet archive",
    "checkpoint": "a folder for this job's progress; keep it to resume",
    "consumed": "the folder to which consumed files are moved",
    "description-table": "the table of tagname and windowsec (in minutes)",
    "feed": "the folder that carries new archive rows from the ingest to the monitors",
    "landing": "the folder in which XML files arrive",
    "mapping-table": "the table of tagid and tagname",
    "output": "the folder to which results are appended as Parquet",
    "processing-clock": "stamp each batch by this machine's clock instead of its files' dates",
    "snapshot-table": "the model's input table; it is created if absent",
    "summary-table": "the table of hourly summaries; it is created if absent",
    "table": "the table of results; it is created if absent",
    "tags": "the names of the model's inputs, in the order of its columns",
}


def _session(options: Namespace) -> SparkSession:
    return build_session(options.master, options.time_zone)


def _build_snapshot_job(options: Namespace, **config_kwargs) -> Ingest:
    start_at = options.start_at
    if start_at and not start_at.tzinfo:
        start_at = start_at.replace(tzinfo=ZoneInfo(options.time_zone))
    config = IngestConfig(
        landing_dir=options.landing,
        consumed_dir=options.consumed,
        archive_dir=options.archive,
        checkpoint_dir=options.checkpoint,
        mapping_table=options.mapping_table,
        edits_table=options.edits_table,
        feed_dir=options.feed,
        batch_seconds=options.batch_seconds,
        time_zone=options.time_zone,
        start_at=start_at,
        remember_seconds=options.remember_seconds,
        processing_clock=options.processing_clock,
        **config_kwargs,
    )
    return snapshot_job(
        _session(options),
        config,
        options.description_table,
        options.tags,
        options.snapshot_table,
        options.strict,
    )


def _stream(options: Namespace) -> None:
    """Ingest incoming files and write a snapshot for every batch time."""
    job = _build_snapshot_job(options, max_files=options.max_files)
    if options.once:
        job.run_available()
    else:
        job.start().awaitTermination()


def _catch_up(options: Namespace) -> None:
    """Ingest all pending files as one batch, write one snapshot, and stop."""
    _build_snapshot_job(options, one_clock=True).run_available()


def _backfill(options: Namespace) -> None:
    """Rebuild the snapshot of every batch in the archive."""
    spark = _session(options)
    archive_df = Archive(spark, options.archive).read()
    description_df = read_table(spark, options.description_table)
    snapshots = replay_snapshots(
        archive_df, description_df, options.tags, strict=options.strict
    )
    table = Table(spark, options.snapshot_table, partition_columns=DAY_COLUMNS)
    table.upsert(snapshots, ["datetimeval"])


def _run_feed_stream(
    options: Namespace, start_query: Callable[..., StreamingQuery], *args
) -> None:
    feed_df = Feed(_session(options), options.feed).stream()
    interval = None if options.once else options.batch_seconds
    start_query(
        feed_df, *args, options.checkpoint, trigger_seconds=interval
    ).awaitTermination()


def _dedup(options: Namespace) -> None:
    """Deduplicate the feed's readings, retaining state for four hours."""
    _run_feed_stream(options, start_dedup, options.output)


def _late_readings(options: Namespace) -> None:
    """Write out the feed's readings that arrive out of order for their tag."""
    _run_feed_stream(options, monitors.start_late_readings, options.output)


def _smooth(options: Namespace) -> None:
    """Maintain an exponentially smoothed value for each tag in the feed."""
    _run_feed_stream(options, monitors.start_smoothing, options.output)


def _silence_alerts(options: Namespace) -> None:
    """Open an alert when a tag in the feed stops reporting, and close it when readings resume."""
    alerts = Table(_session(options), options.table, partition_columns=["heard_on"])
    _run_feed_stream(
        options, monitors.start_silence_alerts, options.description_table, alerts
    )


def _window_averages(options: Namespace) -> None:
    """Average each tag in the feed over tumbling windows of its configured length."""
    averages = Table(_session(options), options.table, partition_columns=["period"])
    _run_feed_stream(
        options, start_window_averages, options.description_table, averages
    )


def _latest_values(options: Namespace) -> None:
    """Maintain each tag's latest value: bootstrap from the archive, then update from the feed."""
    spark = _session(options)
    table = Table(spark, options.table)
    if not table.exists() or table.read().isEmpty():
        load_latest(table, Archive(spark, options.archive).read())
    _run_feed_stream(options, follow_latest_values, table)


def _compact(options: Namespace) -> None:
    """Compact and deduplicate the archive's partitions."""
    maintenance.compact(Archive(_session(options), options.archive), options.hours)


def _roll_up(options: Namespace) -> None:
    """Replace partitions older than the lookback window with hourly summaries."""
    spark = _session(options)
    summaries = Table(spark, options.summary_table)
    maintenance.roll_up_expired(Archive(spark, options.archive), summaries)


def _refresh_names(options: Namespace) -> None:
    """Update the archive's tag names from the mapping table."""
    spark = _session(options)
    mapping_df = read_table(spark, options.mapping_table)
    maintenance.refresh_names(Archive(spark, options.archive), mapping_df)


def _run_job(options: Namespace) -> None:
    """Run a named job on a folder of plant tables."""
    result = all_plans()[options.name](_session(options), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_jobs(options: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, plan in all_plans().items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tagstream")
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--time-zone", default="UTC", help="of device clocks and partitions"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            nargs = "+" if option == "tags" else None
            subparser.add_argument(
                f"--{option}", required=True, nargs=nargs, help=_HELP[option]
            )
        return subparser

    snapshot_options = ("archive", "description-table", "snapshot-table", "tags")
    ingest_options = ("landing", "consumed", "checkpoint", "mapping-table")
    stream = add_command("stream", _stream, *ingest_options, *snapshot_options)
    stream.add_argument(
        "--max-files", type=int, help="work off a backlog so many files at a time"
    )
    catch_up = add_command("catch-up", _catch_up, *ingest_options, *snapshot_options)
    backfill = add_command("backfill", _backfill, *snapshot_options)
    for cmd in (stream, catch_up):
        cmd.add_argument("--edits-table", help="a table of changes to the mapping")
        cmd.add_argument("--feed", help=_HELP["feed"])
        cmd.add_argument(
            "--start-at", type=datetime.fromisoformat, help="skip older files"
        )
        cmd.add_argument(
            "--remember-seconds", type=int, default=IngestConfig.remember_seconds
        )
        cmd.add_argument(
            "--processing-clock", action="store_true", help=_HELP["processing-clock"]
        )
    for cmd in (stream, catch_up, backfill):
        cmd.add_argument(
            "--strict", action="store_true", help="test the age in class 240 as well"
        )

    file_sink_options = ("feed", "checkpoint", "output")
    table_sink_options = ("feed", "checkpoint", "description-table", "table")
    latest_values_options = ("archive", "feed", "checkpoint", "table")
    feed_commands = [
        add_command("dedup", _dedup, *file_sink_options),
        add_command("late-readings", _late_readings, *file_sink_options),
        add_command("smooth", _smooth, *file_sink_options),
        add_command("silence-alerts", _silence_alerts, *table_sink_options),
        add_command("window-averages", _window_averages, *table_sink_options),
        add_command("latest-values", _latest_values, *latest_values_options),
    ]
    for cmd in (stream, *feed_commands):
        cmd.add_argument(
            "--once", action="store_true", help="stop when nothing is waiting"
        )
    for cmd in (stream, catch_up, *feed_commands):
        cmd.add_argument(
            "--batch-seconds", type=int, default=IngestConfig.batch_seconds
        )

    compact = add_command("compact", _compact, "archive")
    compact.add_argument(
        "--hours", nargs="+", help="like year=2025/month=1/day=1/hour=2"
    )
    add_command("roll-up", _roll_up, "archive", "summary-table")
    add_command("refresh-names", _refresh_names, "archive", "mapping-table")

    run = add_command("run", _run_job)
    run.add_argument("name", choices=all_plans(), metavar="name")
    run.add_argument("data_dir")
    run.add_argument("--output", help="a new folder for the result as Parquet")
    add_command("list", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagstream").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
