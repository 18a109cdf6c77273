"""Versioned outputs that are published atomically as full snapshots."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mastmeter.sources import files
from mastmeter.sources.scratch import store


@dataclass(frozen=True)
class VersionedOutput:
    """An output stored as directories v1, v2, ... under one root. Readers use the latest published version.

    Nothing is overwritten or deleted, so a failed run leaves the previous version intact.
    """

    spark: SparkSession
    root: str

    def _numbers(self) -> list[int]:
        names = files.list_directory(self.spark, self.root)
        return sorted(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)),
            reverse=True,
        )

    def current(self) -> str | None:
        """Return the path of the latest published version, or None if there is none."""
        paths = (f"{self.root}/v{version}" for version in self._numbers())
        return next(
            (path for path in paths if files.exists(self.spark, f"{path}/_PUBLISHED")),
            None,
        )

    def require_current(self) -> str:
        path = self.current()
        if path is None:
            raise LookupError(f"nothing has been published at {self.root} yet")
        return path

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield the path of the next version and mark it as published if the block succeeds."""
        path = f"{self.root}/v{max(self._numbers(), default=0) + 1}"
        yield path
        files.touch(self.spark, f"{path}/_PUBLISHED")

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as the next version and read it back."""
        with self.publishing() as path:
            return store(df, path)

    def read(self) -> DataFrame:
        """Read the latest published version."""
        return self.spark.read.parquet(self.require_current())
