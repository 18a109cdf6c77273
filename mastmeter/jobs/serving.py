"""Serving layer: SQL views that combine precomputed daily totals from the archive with totals of unarchived records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from mastmeter.functions.clock import DAY, utc_day
from mastmeter.operators.decode import decode
from mastmeter.operators.metering import aggregate_byte_totals, get_metered_messages
from mastmeter.schemas import DATE, LONG, MESSAGE_SCHEMA, STRING, columns
from mastmeter.sources.files import overwrite_folders
from mastmeter.sources.versions import VersionedOutput

_TOTALS_SCHEMA = columns(id=STRING, type=STRING, value=LONG, day=DATE)

_SERVING_VIEW_SQL = """
SELECT day, id, type, sum(batch_value) AS batch_value, sum(speed_value) AS speed_value, sum(value) AS value
FROM (SELECT day, id, type, value, value AS batch_value, NULL AS speed_value FROM {archived}
      UNION ALL SELECT day, id, type, value, NULL, value FROM {recent})
GROUP BY day, id, type"""


@dataclass(frozen=True)
class DailyTotalsView:
    """A view over daily totals stored under `path`. Queries prune partitions by day and never scan archived messages."""

    spark: SparkSession
    path: str

    @property
    def _archived(self) -> str:
        return f"{self.path}/archived"

    def store_archived(self, messages: DataFrame, users: DataFrame) -> None:
        """Overwrite the stored totals for the days in these archived messages. The input must contain complete days."""
        overwrite_folders(
            _compute_daily_totals(messages, users), self._archived, ["day"]
        )

    def publish_live(
        self, name: str, records: DataFrame, users: DataFrame
    ) -> DataFrame:
        """Register and return a temporary view that meters the records on every query.

        The view is available as `name` in this session, and as global_temp.`name` in the application's other sessions.
        """
        archived_totals = self.spark.read.schema(_TOTALS_SCHEMA).parquet(self._archived)
        view = self.spark.sql(
            _SERVING_VIEW_SQL,
            archived=archived_totals,
            recent=_compute_daily_totals(decode(records), users),
        )
        view.createOrReplaceGlobalTempView(name)
        view.createOrReplaceTempView(name)
        return self.spark.table(name)

    def publish_in_catalog(
        self, name: str, records: DataFrame, users: DataFrame
    ) -> None:
        """Snapshot the records' current totals and create a permanent view in the catalog.

        The view is backed by the external tables `name`_archived and `name`_recent.
        """
        recent_output = VersionedOutput(self.spark, f"{self.path}/recent")
        recent_output.publish(_compute_daily_totals(decode(records), users))
        table_names = {"archived": f"{name}_archived", "recent": f"{name}_recent"}
        table_ddl = f"({_TOTALS_SCHEMA.toDDL()}) USING parquet"
        for statement in (
            f"CREATE TABLE IF NOT EXISTS {name}_archived {table_ddl} PARTITIONED BY (day) LOCATION {{archived}}",
            f"CREATE TABLE IF NOT EXISTS {name}_recent {table_ddl} LOCATION {{recent}}",
            f"ALTER TABLE {name}_archived RECOVER PARTITIONS",
            f"ALTER TABLE {name}_recent SET LOCATION {{recent}}",
            f"CREATE OR REPLACE VIEW {name} AS {_SERVING_VIEW_SQL.format(**table_names)}",
        ):
            self.spark.sql(
                statement,
                archived=self._archived,
                recent=recent_output.require_current(),
            )


def _compute_daily_totals(messages: DataFrame, users: DataFrame) -> DataFrame:
    totals = aggregate_byte_totals(
        get_metered_messages(messages.select(MESSAGE_SCHEMA.names), users), DAY
    )
    return totals.withColumn("day", utc_day(unix_seconds("timestamp"))).select(
        _TOTALS_SCHEMA.names
    )
