"""A full system export: one directory containing a NAME.parquet for each table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mastmeter.schemas import (
    ARCHIVE_SCHEMA,
    METRICS,
    RECORD_SCHEMA,
    USER_EDIT_SCHEMA,
    USERS,
)
from mastmeter.sources.tables import ParquetTable
from mastmeter.sources.topic import RecordedTopic


@dataclass(frozen=True)
class Export:
    """Read-only access to the exported tables, each with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @property
    def archive(self) -> DataFrame:
        return self._read("usage_archive", ARCHIVE_SCHEMA)

    @property
    def records(self) -> DataFrame:
        return self._read("usage_topic", RECORD_SCHEMA)

    @property
    def topic(self) -> RecordedTopic:
        return RecordedTopic(self.path("usage_topic"))

    @property
    def record_stream(self) -> DataFrame:
        return self.topic.stream(self.spark)

    @property
    def users(self) -> DataFrame:
        return self._read("user_metadata", USERS.schema)

    @property
    def user_table(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path("user_metadata"), USERS)

    @property
    def signups(self) -> DataFrame:
        return self._read("user_signups", USERS.schema)

    @property
    def edits(self) -> DataFrame:
        return self._read("user_edits", USER_EDIT_SCHEMA)

    @property
    def edit_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(USER_EDIT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path("user_edits"))

    @property
    def stored_5m(self) -> DataFrame:
        return self._read("stored_bytes_5m", METRICS.schema)

    @property
    def stored_hourly(self) -> DataFrame:
        return self._read("stored_bytes_hourly", METRICS.schema)
