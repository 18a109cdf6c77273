"""Build a graph from messages, with antennas as indexed nodes and handovers as edges."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.handovers import handovers
from mastmeter.operators.joins import fits_broadcast, lookup
from mastmeter.operators.metering import find_hot_sender_keys
from mastmeter.session import small_tasks
from mastmeter.sources.scratch import materialize


class HandoverGraph:
    """A materialized `antennas` table (antenna_id, messages, node) and the handovers between its nodes.

    Nodes are numeric surrogate keys that are much cheaper to shuffle than antenna ids. They sort in the same order,
    so tie-breaking is unchanged. If the mapping is too large to broadcast, applying it would shuffle every message,
    so the antenna ids are used as nodes instead.
    """

    def __init__(self, messages: DataFrame):
        traffic = (
            messages.groupBy("antenna_id")
            .agg(count("*").alias("messages"))
            .dropna()
            .orderBy("antenna_id")
        )
        antennas = materialize(
            traffic.withColumn("node", monotonically_increasing_id()), "antennas"
        )
        self._messages = messages
        self._is_numbered = fits_broadcast(antennas.drop("messages"))
        self.antennas = (
            antennas
            if self._is_numbered
            else antennas.withColumn("node", col("antenna_id"))
        )

    def handovers(self) -> DataFrame:
        """Return the `handovers` with node ids in place of antenna ids. Run actions on them within `small_tasks`."""
        indexed_messages = self._translate(
            self._messages, "antenna_id", "antenna_id", "node"
        )
        return handovers(indexed_messages, busy=find_hot_sender_keys(self._messages))

    def small_tasks(self) -> AbstractContextManager[None]:
        """Return a context in which actions use enough tasks to sort the messages without spilling."""
        return small_tasks(
            self.antennas.sparkSession,
            self.antennas.agg(sum_or_zero("messages")).first()[0],
        )

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Map the node ids in `columns` back to antenna ids."""
        for column in columns:
            df = self._translate(df, column, "node", "antenna_id")
        return df

    def _translate(
        self, df: DataFrame, column: str, source: str, target: str
    ) -> DataFrame:
        if not self._is_numbered:
            return df
        mapping = self.antennas.select(source, target).toDF(column, "_target")
        return (
            lookup(df, mapping, column, small=True)
            .withColumn(column, col("_target"))
            .drop("_target")
        )
