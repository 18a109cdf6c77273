"""Command-line interface: `python -m mastmeter COMMAND ...`. All arguments are validated before Spark starts."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from mastmeter.config import load_settings
from mastmeter.functions.clock import parse_day, parse_hour
from mastmeter.jobs import archive_upkeep, metric_upkeep
from mastmeter.jobs.backfill import run_backfill
from mastmeter.jobs.batch_layer import run_batch_layer, run_hourly_metrics
from mastmeter.jobs.erasure import PersonalData, erase_closed_accounts
from mastmeter.jobs.provision import provision
from mastmeter.jobs.reporting import REPORTS, Scope, publish_report
from mastmeter.jobs.serving import DailyTotalsView
from mastmeter.jobs.two_layers import run_lambda_pipeline
from mastmeter.jobs.user_edits import UserCdcTable
from mastmeter.operators.merge import upsert_by_key
from mastmeter.operators.metering import aggregate_hourly_totals
from mastmeter.schemas import METRICS, USERS, TableSpec
from mastmeter.session import create_cluster_session
from mastmeter.sources.archive import filed_between, read_archive, sent_between
from mastmeter.sources.tables import ParquetTable, Table
from mastmeter.sources.topic import RecordedTopic
from mastmeter.streaming.health import HEALTH, HealthLog
from mastmeter.streaming.outputs import LIVE_OUTPUTS, run_live_outputs
from mastmeter.streaming.runner import StreamListener
from mastmeter.streaming.speed_layer import run_speed_layer

log = logging.getLogger(__name__)

_Handler = Callable[[SparkSession, Namespace], None]
_ArgumentSpec = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[_Handler, Sequence[_ArgumentSpec]]] = {}


def _register_command(
    name: str, *arguments: _ArgumentSpec
) -> Callable[[_Handler], _Handler]:
    """Register the decorated function as the subcommand `name`. Its docstring becomes the help text."""

    def register(handler: _Handler) -> _Handler:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _make_argument(
    flag: str, converter: Callable[[str], Any] | None = None, **options: Any
) -> _ArgumentSpec:
    """Build an argparse argument spec. If `converter` rejects a value, its error message is shown to the user."""

    def parse_value(text: str) -> Any:
        try:
            return converter(text)
        except (ValueError, OSError) as error:
            raise ArgumentTypeError(str(error)) from error

    return flag, {"type": parse_value, **options} if converter else options


def _make_hour_argument(
    flag: str, help_text: str, required: bool = True
) -> _ArgumentSpec:
    return _make_argument(
        flag,
        parse_hour,
        required=required,
        metavar="HOUR",
        help=f"{help_text}, as 2021-02-20T21:00+01:00",
    )


def _make_day_argument(flag: str, help_text: str) -> _ArgumentSpec:
    return _make_argument(
        flag,
        parse_day,
        required=True,
        metavar="DAY",
        help=f"{help_text}, as 2021-02-20",
    )


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ValueError("must be at least 1")
    return int(text)


_CONFIG_ARG = _make_argument(
    "--config",
    load_settings,
    required=True,
    metavar="TOML",
    help="the deployment's configuration",
)
_ARCHIVE_ARG = _make_argument(
    "--archive", metavar="PATH", help="read this archive instead of the deployment's"
)
_SIGNUPS_ARG = _make_argument(
    "--signups",
    metavar="TABLE",
    help="add these users, unless their id is there already",
)
_HEALTH_ARG = _make_argument(
    "--health",
    metavar="TABLE",
    help="record each micro-batch and failure in this table",
)
_HOUR_RANGE_ARGS = _make_hour_argument(
    "--start", "the first hour"
), _make_hour_argument("--end", "the hour after the last")
_OPTIONAL_HOUR_RANGE_ARGS = _make_hour_argument(
    "--start", "the first hour", False
), _make_hour_argument("--end", "the hour after the last", False)
_UNARCHIVED_RECORDS_ARG = _make_argument(
    "--records",
    required=True,
    metavar="PARQUET",
    help="broker records that the archive lacks",
)

_UNBOUNDED_TIME_RANGE = datetime.min.replace(tzinfo=UTC), datetime.max.replace(
    tzinfo=UTC
)


def _load_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_archive(spark, args.archive or args.config.archive)


def _load_archive_range(
    spark: SparkSession, args: Namespace, range_filter: Callable[..., DataFrame]
) -> DataFrame:
    """Load the archive, applying `range_filter` if a start or end is given."""
    archive = _load_archive(spark, args)
    return (
        range_filter(
            archive,
            args.start or _UNBOUNDED_TIME_RANGE[0],
            args.end or _UNBOUNDED_TIME_RANGE[1],
        )
        if args.start or args.end
        else archive
    )


def _build_scope(spark: SparkSession, args: Namespace) -> Scope:
    return Scope(spark, args.config, args.start, args.end, args.archive)


def _load_signups(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        args.config.table(spark, args.signups, USERS).read_required()
        if args.signups
        else None
    )


def _build_monitors(spark: SparkSession, args: Namespace) -> list[StreamListener]:
    return (
        [HealthLog(args.config.table(spark, args.health, HEALTH), args.config.topic)]
        if args.health
        else []
    )


@_register_command("provision", _CONFIG_ARG, _SIGNUPS_ARG)
def _provision(spark: SparkSession, args: Namespace) -> None:
    """Create the four tables if they don't exist and load new users."""
    provision(spark, args.config, _load_signups(spark, args))


@_register_command("speed", _CONFIG_ARG, _HEALTH_ARG)
def _run_speed(spark: SparkSession, args: Namespace) -> None:
    """Run the speed layer: archive the topic, append 5-minute totals and store late-arriving messages."""
    run_speed_layer(spark, args.config, _build_monitors(spark, args))


@_register_command(
    "live",
    _make_argument(
        "outputs",
        nargs="+",
        choices=LIVE_OUTPUTS,
        metavar="OUTPUT",
        help="any of %(choices)s",
    ),
    _CONFIG_ARG,
    _HEALTH_ARG,
)
def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Run additional streaming queries on the topic, each writing to the table of the same name."""
    run_live_outputs(spark, args.config, args.outputs, _build_monitors(spark, args))


@_register_command(
    "batch",
    _CONFIG_ARG,
    _make_hour_argument("--hour", "the hour"),
    _make_argument(
        "--replace-history",
        action="store_true",
        help="keep no other hour in the historical archive",
    ),
)
def _run_batch(spark: SparkSession, args: Namespace) -> None:
    """Run the batch layer for one archived hour."""
    run_batch_layer(spark, args.config, args.hour, args.replace_history)


@_register_command(
    "hourly-metrics",
    _make_hour_argument("--hour", "the hour"),
    _make_argument("--archive", required=True, metavar="PATH"),
    _make_argument("--users", required=True, metavar="TABLE"),
    _make_argument("--target", required=True, metavar="TABLE"),
    _make_argument(
        "--config",
        load_settings,
        metavar="TOML",
        help="without it, the tables are Parquet paths",
    ),
)
def _run_hourly_metrics(spark: SparkSession, args: Namespace) -> None:
    """Append one archived hour's totals to a table, and write nothing else."""

    def resolve_table(name: str, spec: TableSpec) -> Table:
        return (
            args.config.table(spark, name, spec)
            if args.config
            else ParquetTable(spark, name, spec)
        )

    run_hourly_metrics(
        spark,
        args.hour,
        args.archive,
        resolve_table(args.users, USERS),
        resolve_table(args.target, METRICS),
    )


@_register_command(
    "backfill",
    _CONFIG_ARG,
    *_OPTIONAL_HOUR_RANGE_ARGS,
    _make_argument(
        "--hours-per-step",
        _parse_positive_int,
        default=168,
        metavar="N",
        help="process and record this many at a time",
    ),
    _make_argument(
        "--max-steps",
        _parse_positive_int,
        metavar="N",
        help="stop after this many steps",
    ),
    _ARCHIVE_ARG,
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run the batch layer for all archived hours that are unprocessed or have new messages."""
    run_backfill(
        spark,
        args.config,
        args.start,
        args.end,
        args.hours_per_step,
        args.max_steps,
        args.archive,
    )


@_register_command(
    "two-layers",
    _CONFIG_ARG,
    _SIGNUPS_ARG,
    _make_hour_argument("--end", "the first hour to leave for later", required=False),
)
def _run_two_layers(spark: SparkSession, args: Namespace) -> None:
    """Provision the tables, consume the topic's backlog, then run the batch layer on the archive."""
    run_lambda_pipeline(spark, args.config, _load_signups(spark, args), args.end)


@_register_command("compact", _CONFIG_ARG, _ARCHIVE_ARG, *_OPTIONAL_HOUR_RANGE_ARGS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Publish a compacted, deduplicated copy of the archive, optionally limited to a range of hours."""
    archive = _load_archive_range(spark, args, filed_between)
    report = archive_upkeep.compact_archive(
        archive, args.config.published(spark, "compacted")
    )
    args.config.published(spark, "compaction_report").publish(report)


@_register_command("refile", _CONFIG_ARG, _ARCHIVE_ARG, *_OPTIONAL_HOUR_RANGE_ARGS)
def _refile(spark: SparkSession, args: Namespace) -> None:
    """Publish the archive repartitioned by UTC event hour, optionally limited to an event-time range."""
    messages = _load_archive_range(spark, args, sent_between)
    report = archive_upkeep.repair_partitions(
        messages, args.config.published(spark, "refiled")
    )
    args.config.published(spark, "refiling_report").publish(report)


@_register_command(
    "expire",
    _CONFIG_ARG,
    _make_day_argument("--cutoff", "the first day whose messages stay raw"),
    _ARCHIVE_ARG,
    _make_argument(
        "--summary",
        metavar="PATH",
        help="the summary of the messages that have left that archive already",
    ),
)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Publish the archive with expired messages rolled up into daily summaries."""
    summary = archive_upkeep.read_summary(spark, args.summary) if args.summary else None
    tiers = archive_upkeep.ArchiveTiers(_load_archive(spark, args), summary)
    archive_upkeep.expire_messages(
        tiers, args.cutoff, args.config.published(spark, "retained")
    )


@_register_command("erase", _CONFIG_ARG, _ARCHIVE_ARG)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Publish the archive, users and hourly totals with closed accounts erased, plus a receipt per account."""
    tables = args.config.tables(spark)
    data = PersonalData(
        _load_archive(spark, args),
        tables.users.read_required(),
        tables.metrics_hourly.read(),
    )
    erase_closed_accounts(
        data, args.config.edits(spark), args.config.published(spark, "erased")
    )


@_register_command("merge-edits", _CONFIG_ARG)
def _merge_edits(spark: SparkSession, args: Namespace) -> None:
    """Publish the user table with the change log applied."""
    cdc_table = UserCdcTable(spark, f"{args.config.storage_root}/edited_users")
    cdc_table.start_from(args.config.tables(spark).users.read_required())
    cdc_table.merge(args.config.edits(spark))
    args.config.published(spark, "users").publish(cdc_table.read())


@_register_command("rebuild-5m", _CONFIG_ARG, *_HOUR_RANGE_ARGS, _ARCHIVE_ARG)
def _rebuild_5m(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a period's 5-minute totals from the archive, including late messages."""
    scope = _build_scope(spark, args)
    metric_upkeep.rebuild_five_minute_metrics(
        scope.messages, scope.users, args.config.tables(spark).metrics_5m
    )


@_register_command("upsert-hourly", _CONFIG_ARG, *_HOUR_RANGE_ARGS, _ARCHIVE_ARG)
def _upsert_hourly(spark: SparkSession, args: Namespace) -> None:
    """Recompute a period's hourly totals and upsert them into the hourly metrics table."""
    scope = _build_scope(spark, args)
    upsert_by_key(
        args.config.tables(spark).metrics_hourly,
        aggregate_hourly_totals(scope.messages, scope.users),
    )


@_register_command(
    "restate",
    _CONFIG_ARG,
    _UNARCHIVED_RECORDS_ARG,
    _make_hour_argument("--before", "the hour before which a message counts as late"),
    _ARCHIVE_ARG,
)
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Write the hourly totals changed by late messages to the hourly_corrections table."""
    records = RecordedTopic(args.records).records(spark)
    users = args.config.tables(spark).users.read_required()
    corrections = args.config.table(
        spark, "hourly_corrections", metric_upkeep.CORRECTIONS
    )
    archive_index = args.config.archive_index(spark, args.archive)
    metric_upkeep.restate_late_hours(
        records, archive_index, users, args.before, corrections
    )


@_register_command(
    "serve",
    _CONFIG_ARG,
    _UNARCHIVED_RECORDS_ARG,
    _make_day_argument("--start", "the first UTC day to add up anew"),
    _make_day_argument("--end", "the day after the last"),
    _make_argument("--view", default="usage_serving_view", metavar="NAME"),
    _ARCHIVE_ARG,
)
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Publish a catalog view of daily totals across archived and unarchived records."""
    scope = _build_scope(spark, args)
    serving_view = DailyTotalsView(spark, f"{args.config.storage_root}/served")
    serving_view.store_archived(scope.messages, scope.users)
    serving_view.publish_in_catalog(
        args.view, RecordedTopic(args.records).records(spark), scope.users
    )


@_register_command("consolidate", _CONFIG_ARG)
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Publish the 5-minute table with replayed rows removed and partial aggregates summed."""
    metrics = args.config.tables(spark).metrics_5m.read_required()
    metric_upkeep.consolidate_metrics(
        metrics, args.config.published(spark, "consolidated")
    )


@_register_command(
    "report",
    _make_argument(
        "reports",
        nargs="+",
        choices=REPORTS,
        metavar="REPORT",
        help="any of %(choices)s",
    ),
    _CONFIG_ARG,
    _make_day_argument("--start", "the first UTC day"),
    _make_day_argument("--end", "the day after the last"),
    _ARCHIVE_ARG,
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish reports or model predictions based on the traffic in a date range."""
    for name in args.reports:
        log.info(
            "%s is published at %s",
            name,
            publish_report(name, _build_scope(spark, args)),
        )


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(
        prog="mastmeter", description="Meter the bytes that mobile antennas carry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, start=None, end=None)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    args = parser.parse_args(argv)
    if args.start and args.end and args.start >= args.end:
        parser.error("--end must be after --start")
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, creating one if none is provided."""
    args = _parse_args(argv)
    if spark is not None:
        args.run(spark, args)
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mastmeter").setLevel(logging.INFO)
    with create_cluster_session("mastmeter") as session:
        args.run(session, args)
