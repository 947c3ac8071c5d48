"""Tables cut into parts, of which a job reads and writes only those it needs.

``PartTable`` holds results: a part is always replaced as a whole.  ``PartLog`` collects what micro-batches add:
one delta per part and batch, combined into one once there are many.  Writing a batch again replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.sources.store import TableStore

#: Deltas of a part that are combined.
MOST_DELTAS = 32

#: Most files of a part whose rows are ``gathered``.
FILES = 2


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` with those of each ``part`` in a few tasks: otherwise every task would write a file of its own to every part."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in rows.columns if c != "part"]
    return rows.repartition(tasks, "part", F.pmod(F.xxhash64(*others), F.lit(FILES)))


def _write(rows: DataFrame, path: str, *keys: str) -> None:
    """Write ``rows`` in place of the folders of their ``keys``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


class PartTable:
    """Rows by ``part`` under ``path``; ``schema`` leaves ``part`` out."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.files = TableStore(spark, path)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` in place of all rows of their parts."""
        _write(rows, self.path, "part")

    def written(self) -> bool:
        """Whether a write was ever finished."""
        return self.files.has_file(f"{self.path}/_SUCCESS")

    def parts(self) -> list[int]:
        return [int(name.removeprefix("part=")) for name in self.files.folders(self.path) if name.startswith("part=")]

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some parts; none before the first were written."""
        if not self.files.folders(self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(f"{self.schema}, part long").parquet(self.path)
        return (stored if parts is None else stored.where(F.col("part").isin(sorted(parts)))).drop("part")


class PartLog:
    """Rows added by batch; ``combine`` turns a part's rows into fewer that mean the same."""

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path, schema, combine
        self.files = TableStore(spark, path)

    def add(self, rows: DataFrame, parts: Iterable[int], batch_id: int) -> None:
        """Add a batch's ``rows``, which have a ``part``, one of ``parts``."""
        self._write(rows, 0, batch_id)
        for part in parts:
            if len(self._folders(part)) > MOST_DELTAS:
                self._write(self.read([part]).withColumn("part", F.lit(part)), 1, batch_id)

    def _write(self, rows: DataFrame, combined: int, batch_id: int) -> None:
        _write(rows.withColumn("combined", F.lit(combined)).withColumn("batch", F.lit(batch_id)), self.path, "part", "combined", "batch")

    def _folders(self, part: int) -> list[str]:
        """The part's latest combined rows and the deltas since."""
        deltas, combined = (sorted(int(name.removeprefix("batch=")) for name in self.files.folders(f"{self.path}/part={part}/combined={kind}")) for kind in (0, 1))
        since = combined[-1:] or [-1]
        return [f"{self.path}/part={part}/combined=1/batch={batch}" for batch in combined[-1:]] + [
            f"{self.path}/part={part}/combined=0/batch={batch}" for batch in deltas if batch > since[0]]

    def parts(self) -> list[int]:
        return [int(name.removeprefix("part=")) for name in self.files.folders(self.path) if name.startswith("part=")]

    def read(self, parts: Iterable[int]) -> DataFrame:
        """The combined rows of some parts."""
        folders = [folder for part in sorted(parts) for folder in self._folders(part)]
        return self.combine(self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema))
