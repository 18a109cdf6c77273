"""Run reports and models on a deployment's traffic for a given time range."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_date, unix_seconds

from mastmeter.config import Settings
from mastmeter.functions.clock import DAY, HOUR, epoch_seconds
from mastmeter.models import abuse, breach_risk, load_forecast, next_antenna, segments
from mastmeter.operators.metering import quota_breaches
from mastmeter.reports import (
    antennas,
    estimates,
    mobility,
    quality,
    quotas,
    traffic,
    users,
)
from mastmeter.schemas import MESSAGE_SCHEMA, USERS
from mastmeter.sources.archive import read_archive, sent_between
from mastmeter.sources.scratch import materialize, temporary_scratch
from mastmeter.sources.tables import Period
from mastmeter.sources.versions import VersionedOutput


@dataclass(frozen=True)
class Scope:
    """The inputs to a report. Messages and metrics are filtered to [`start`, `end`); other sources are read in full.

    A report that needs a longer time range reads a `widened` scope, then filters its result back to the original range.
    `archive_path` overrides the deployment's archive, for example with a compacted copy.
    """

    spark: SparkSession
    settings: Settings
    start: datetime
    end: datetime
    archive_path: str | None = None

    @property
    def messages(self) -> DataFrame:
        return sent_between(
            read_archive(self.spark, self.archive_path or self.settings.archive),
            self.start,
            self.end,
        )

    @property
    def metrics_5m(self) -> DataFrame:
        return self.settings.tables(self.spark).metrics_5m.read(self._period)

    @property
    def metrics_hourly(self) -> DataFrame:
        return self.settings.tables(self.spark).metrics_hourly.read(self._period)

    @property
    def records(self) -> DataFrame:
        return self.settings.required("topic").records(self.spark)

    @property
    def users(self) -> DataFrame:
        return self.settings.tables(self.spark).users.read_required()

    @property
    def signups(self) -> DataFrame:
        return self.settings.table(
            self.spark, self.settings.names.signups, USERS
        ).read()

    @property
    def edits(self) -> DataFrame:
        return self.settings.edits(self.spark)

    def output(self, name: str) -> VersionedOutput:
        return self.settings.published(self.spark, name)

    def widened(self, lookback_seconds: int, lookahead_seconds: int = 0) -> "Scope":
        """Return a copy of the scope with its time range extended by the lookback and lookahead."""
        return replace(
            self,
            start=self.start - timedelta(seconds=lookback_seconds),
            end=self.end + timedelta(seconds=lookahead_seconds),
        )

    def holds_instant(self, column: str) -> Column:
        return self._period.holds_instant(column)

    def holds_day(self) -> Column:
        return unix_date("day").between(
            epoch_seconds(self.start) // DAY, (epoch_seconds(self.end) - 1) // DAY
        )

    @property
    def _period(self) -> Period:
        return Period(((epoch_seconds(self.start), epoch_seconds(self.end)),))


def _build_monthly_statements(scope: Scope) -> DataFrame:
    """Build statements for the full calendar month in which the scope starts."""
    month_start = scope.start.astimezone(UTC).replace(day=1, hour=0, minute=0, second=0)
    month_scope = replace(
        scope, start=month_start, end=month_start + timedelta(days=31)
    )
    return users.monthly_statements(
        month_scope.messages, scope.users, month_start.year, month_start.month
    )


def _compute_trailing_day_usage(scope: Scope) -> DataFrame:
    return users.trailing_day_usage(scope.widened(DAY).messages).where(
        scope.holds_instant("timestamp")
    )


def _find_runs_starting_in_scope(
    scope: Scope,
    find_runs: Callable[[Scope], DataFrame],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Return the runs that start in the scope, reading ahead until all end. A gap over `max_gap` seconds ends a run."""
    lookahead_seconds = DAY
    while True:
        extended_scope = scope.widened(max_gap, lookahead_seconds)
        runs = materialize(
            find_runs(extended_scope).where(scope.holds_instant(start_col)), "runs"
        )
        if runs.where(
            unix_seconds(end_col) + max_gap >= epoch_seconds(extended_scope.end)
        ).isEmpty():
            return runs
        lookahead_seconds *= 4


def _find_sessions(scope: Scope) -> DataFrame:
    def find_runs(extended_scope: Scope) -> DataFrame:
        return users.sessions(extended_scope.messages)

    return _find_runs_starting_in_scope(
        scope, find_runs, "started_at", "ended_at", users.SESSION_PAUSE
    )


def _find_breach_streaks(scope: Scope) -> DataFrame:
    def find_runs(extended_scope: Scope) -> DataFrame:
        return quotas.find_breach_streaks(
            quota_breaches(extended_scope.messages, extended_scope.users)
        )

    return _find_runs_starting_in_scope(
        scope, find_runs, "first_hour", "last_hour", HOUR
    )


def _estimate_active_users(scope: Scope) -> DataFrame:
    sketches = estimates.store_user_sketches(
        scope.widened(6 * DAY).messages, scope.output("user_sketches").root
    )
    return estimates.estimate_active_users(sketches).where(scope.holds_day())


def _forecast_load(scope: Scope) -> DataFrame:
    model_output = scope.output("load_model")
    load_forecast.fit_load_model(scope.messages, scope.start, scope.end, model_output)
    return load_forecast.forecast_loads(model_output, scope.end, hours=48)


def _predict_breach_risk(scope: Scope) -> DataFrame:
    model_output = scope.output("breach_model")
    prediction_date = scope.end.astimezone(UTC).date()
    history_days = breach_risk.TRAINING_DAYS + breach_risk.LOOKBACK_DAYS
    history = replace(scope, start=scope.end - timedelta(days=history_days)).messages
    breach_risk.fit_breach_model(history, scope.users, prediction_date, model_output)
    return breach_risk.predict_breach_probabilities(
        model_output, history, scope.users, prediction_date
    ).drop("breached")


REPORTS: dict[str, Callable[[Scope], DataFrame]] = {
    "offset_gaps": lambda scope: quality.find_offset_gaps(scope.records),
    "ingest_lag": lambda scope: quality.compute_ingest_lag(scope.records),
    "lateness_tradeoff": lambda scope: quality.compute_lateness_tradeoff(
        scope.records, scope.users
    ),
    "resends": lambda scope: quality.summarize_resends(scope.records),
    "metering_balance": lambda scope: quality.compute_metering_balance(
        scope.messages, scope.users
    ),
    "unmetered_senders": lambda scope: quality.find_unmetered_senders(
        scope.messages, scope.users, scope.signups
    ),
    "repeated_users": lambda scope: quality.find_duplicate_users(
        scope.users, scope.messages
    ),
    "inconsistent_windows": lambda scope: quality.find_inconsistent_windows(
        scope.metrics_5m
    ),
    "layer_differences": lambda scope: quality.find_layer_differences(
        scope.metrics_5m, scope.metrics_hourly
    ),
    "quota_history": lambda scope: quotas.build_quota_history(scope.users, scope.edits),
    "breaches_as_of": lambda scope: quotas.find_breaches_as_of(
        scope.messages, scope.users, scope.edits
    ),
    "breach_streaks": _find_breach_streaks,
    "unfounded_breaches": lambda scope: quotas.find_false_breaches(
        scope.messages, scope.users
    ),
    "proposed_quotas": lambda scope: quotas.recommend_quotas(
        scope.messages, scope.users
    ),
    "statements": _build_monthly_statements,
    "trailing_day_usage": _compute_trailing_day_usage,
    "sessions": _find_sessions,
    "account_groups": lambda scope: users.account_groups(
        [scope.users, scope.signups, scope.edits]
    ),
    "daily_cube": lambda scope: traffic.build_daily_cube(scope.messages),
    "heaviest_users": lambda scope: traffic.find_top_users(scope.messages),
    "app_trend": lambda scope: traffic.compute_app_trend(
        scope.widened(7 * DAY).messages
    ).where(scope.holds_day()),
    "active_users": _estimate_active_users,
    "size_quantiles": lambda scope: estimates.estimate_message_size_quantiles(
        scope.messages
    ),
    "heavy_senders": lambda scope: estimates.find_heavy_senders(scope.messages),
    "weighted_sample": lambda scope: estimates.draw_weighted_sample(
        scope.messages.select(MESSAGE_SCHEMA.names)
    ),
    "busy_hours": lambda scope: antennas.find_busy_hours(scope.messages),
    "billing_loads": lambda scope: antennas.compute_billing_loads(
        scope.messages, scope.start, scope.end
    ),
    "peak_concurrency": lambda scope: antennas.compute_peak_concurrency(scope.messages),
    "load_anomalies": lambda scope: antennas.detect_load_anomalies(scope.messages),
    "outages": lambda scope: antennas.detect_outages(
        scope.messages, scope.start, scope.end
    ),
    "neighbour_relations": lambda scope: mobility.compute_neighbour_relations(
        scope.messages
    ),
    "mobility_zones": lambda scope: mobility.find_mobility_zones(scope.messages),
    "handover_rank": lambda scope: mobility.compute_handover_rank(scope.messages),
    "tracking_areas": lambda scope: mobility.tracking_areas(
        scope.messages, scope.settings.tracking_areas
    ),
    "load_forecast": _forecast_load,
    "breach_risk": _predict_breach_risk,
    "next_antennas": lambda scope: next_antenna.build_route_table(scope.messages),
    "segments": lambda scope: segments.segment_users(
        scope.messages, scope.output("segment_profiles")
    ),
    "abuse_scores": lambda scope: abuse.compute_abuse_scores(
        scope.messages, scope.users
    ),
}


def publish_report(name: str, scope: Scope) -> str:
    """Publish a new version of the named report from `REPORTS` and return that version's path."""
    output = scope.output(name)
    with temporary_scratch(scope.spark):
        output.publish(REPORTS[name](scope))
    return output.require_current()
