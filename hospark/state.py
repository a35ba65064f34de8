"""Small tables that jobs keep between runs, saved as a log of changes with snapshots.

Cursors and running totals change a little with every run. Each change is a
version of its own, written as one file that is visible whole or not at all.
After ``COMPACT_AFTER`` versions, the merged table opens a new epoch, and readers
read the newest epoch only. A read therefore costs the same however many
versions there have been. Older epochs stay, as the history of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Versions of one epoch.
COMPACT_AFTER = 50


class StateLog:
    """The state saved under ``path`` with columns ``schema``.

    ``merge`` turns the rows of several versions (with their version ``v``) into the
    rows of the state; merging merged rows with later ones must give the same as
    merging them all. One job at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 compact_after: int = COMPACT_AFTER):
        self.spark, self.path, self.schema = spark, path, schema
        self.merge, self.compact_after = merge, compact_after

    def _epoch(self, number: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/epoch={number}")
        except AnalysisException:
            return None

    def _newest(self) -> tuple[int, DataFrame | None]:
        """The newest epoch, found by doubling and halving, without listing the older ones."""
        if (rows := self._epoch(0)) is None:
            return 0, None
        known, missing = 0, 1
        while (later := self._epoch(missing)) is not None:
            known, missing, rows = missing, 2 * missing + 1, later
        while missing - known > 1:
            middle = (known + missing) // 2
            if (later := self._epoch(middle)) is None:
                missing = middle
            else:
                known, rows = middle, later
        return known, rows

    def read(self) -> DataFrame:
        """The current state; no rows before the first version."""
        _, rows = self._newest()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(rows).select(*self.spark.createDataFrame([], self.schema).columns)

    def version(self) -> int:
        """The number of the newest version that holds rows, 0 before the first."""
        _, rows = self._newest()
        return 0 if rows is None else int(rows.agg(F.coalesce(F.max("v"), F.lit(0))).first()[0])

    def add(self, rows: DataFrame, version: int) -> None:
        """Saves ``rows`` as ``version``, unless that version or a later one is there.

        A job repeated after a crash may therefore add the same version again.
        """
        epoch, saved = self._newest()
        if saved is not None:
            last, versions = saved.agg(F.coalesce(F.max("v"), F.lit(0)), F.count_distinct("v")).first()
            if last >= version:
                return
            if versions >= self.compact_after:
                epoch += 1
                self._write(self.read(), epoch, last)
        self._write(rows, epoch, version)

    def _write(self, rows: DataFrame, epoch: int, version: int) -> None:
        columns = self.spark.createDataFrame([], self.schema).columns
        rows.select(*columns).coalesce(1).write.mode("append").parquet(f"{self.path}/epoch={epoch}/v={version}")
