"""Positions in a total order, without sorting any group in one task.

* ``number_in_buckets`` cuts every group along a coarse form of its order (an hour, a text
  prefix).  Bucket sizes give the position before each bucket, and only rows of one bucket
  are sorted together.  It is one plan for any size and writes nothing.
* ``number_rows`` serves orders without such a coarse form: rows are range-partitioned,
  stored once and numbered from the row counts of the partitions.

For top-k per group use ``top_k_within`` instead: Spark evaluates it with a
``WindowGroupLimit`` that trims each group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"
_IDX = "__idx"
_ROWID = "__rowid"


def number_in_buckets(df: DataFrame, order: Sequence[Column], bucket: str, by: Sequence[str] = (),
                      sizes: DataFrame | None = None, pos: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based position of each row within ``by`` in ``order``.

    Column ``bucket`` must fall, or stay, from each row to the next in ``order``; it is
    dropped.  ``sizes`` may give the rows per ``by`` and ``bucket`` in column ``n`` when they
    are cheaper to get than by counting ``df``.
    """
    by = list(by)
    if sizes is None:
        sizes = df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*by).orderBy(F.desc(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    # One key for the window and the join, so that rows are shuffled once.  Within it, nulls are equal.
    group = F.struct(*by, bucket).alias("__group")
    before = sizes.select(group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before"))
    others = [c for c in df.columns if c not in (*by, bucket)]
    inside = df.select(group, *others).withColumn(pos, F.row_number().over(Window.partitionBy("__group").orderBy(*order)))
    columns = [F.col("__group")[c].alias(c) if c in by else F.col(c) for c in df.columns if c not in (bucket, pos)]
    return inside.join(before, "__group").select(*columns, (F.col(pos) + F.col("__before")).alias(pos))


def number_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (),
                pos: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``pos``, the 1-based position of each row within ``by`` in ``order``.

    ``order`` must be a total order inside each group (end it with a unique
    column) so positions are repeatable.  Without ``by`` the positions run over
    the whole table.  The sorted rows are stored once in the session's shared
    folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    from flockstat.session import new_workspace

    by = list(by)
    sort_keys = [F.asc_nulls_first(c) for c in by] + list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *sort_keys)
              .sortWithinPartitions(*sort_keys)
              .withColumn(_ROWID, F.monotonically_increasing_id()))
    stored_at = new_workspace(spark, "numbered")
    ranged.write.parquet(stored_at)
    ranged = spark.read.parquet(stored_at)
    ranged = (ranged.withColumn(_PART, F.shiftright(F.col(_ROWID), 33))
              .withColumn(_IDX, F.col(_ROWID).bitwiseAND(F.lit((1 << 33) - 1))))
    renamed = {c: f"__g{i}" for i, c in enumerate(by)}
    pieces = (ranged.groupBy(_PART, *by)
              .agg(F.count(F.lit(1)).alias("__cnt"), F.min(_IDX).alias("__first"))
              .select(F.col(_PART).alias("__p"), *[F.col(c).alias(renamed[c]) for c in by],
                      "__cnt", "__first"))
    earlier = (Window.partitionBy(*renamed.values()) if by else Window.partitionBy()).orderBy("__p")
    pieces = pieces.withColumn(
        "__before",
        F.coalesce(F.sum("__cnt").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cond = [F.col(_PART) == F.col("__p")] + [F.col(c).eqNullSafe(F.col(renamed[c])) for c in by]
    out = (ranged.join(pieces, cond, "inner")
           .withColumn(pos, F.col("__before") + F.col(_IDX) - F.col("__first") + 1)
           .drop("__p", "__cnt", "__first", "__before", *renamed.values()))
    return out.drop(_ROWID, _PART, _IDX)


def top_k_within(df: DataFrame, order: Sequence[Column], by: Sequence[str], k: int,
                 pos: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``pos``.

    Compiles to a ``WindowGroupLimit`` before and after the shuffle, so a hot
    group is cut to ``k`` rows per input partition before it moves.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)
