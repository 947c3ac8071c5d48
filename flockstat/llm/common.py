"""Shared steps of the text operators: scans, stored stages, folds, text slices."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.session import new_workspace, ship_package
from flockstat.sources.tables import table_path

#: Text handled at a time inside a task, in characters; one longer text is handled alone.
SLICE_CHARS = 4_000_000

#: Session setting that removes a query's shuffle files when it ends.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folder of every stored step that may still be read.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of ``root`` with the schema stored in its files; also readies Python workers."""
    ship_package(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps neither repeat the work nor depend on an
    executor that may be gone.  Shuffle files of the write are removed right after it.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    step = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[step] = path
    return step


def discard(*steps: DataFrame) -> None:
    """Remove the folders that ``stored`` wrote for ``steps``; nothing may read these any more.

    Other DataFrames are left alone.
    """
    for step in steps:
        if path := _FOLDERS.pop(step, None):
            context = step.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fold that never moves."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % F.lit(divisor)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimizer may otherwise copy an expensive column into a lambda, where it would be
    computed anew for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A to Z lower-cased."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches so that no slice holds much more than ``limit`` characters.

    Yields each slice with its texts, null texts as empty ones.
    """
    for batch in batches:
        texts = ["" if value is None else value for value in batch.column(text).to_pylist()]
        start = size = 0
        for i, value in enumerate(texts):
            if size and size + len(value) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(value)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut frames of rows sorted by ``keys`` so that no group of equal keys is split."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = int(np.argmax(last))
        if held and cut == 0 and (held[-1][keys].iloc[-1] == frame[keys].iloc[0]).all():
            held.append(frame)
            continue
        yield pd.concat([*held, frame.iloc[:cut]], ignore_index=True)
        held = [frame.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``most`` labelled rows, the same ones at every run.

    The sample is bounded, so it is broadcast and no text is shuffled.
    """
    sample = (labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
