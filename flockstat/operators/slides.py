"""The top tags at every slide, silent slides included, with short lists filled up by expired tags.

A tag that was seen once stays a candidate for good, with count zero once it has left the window.  Among
expired tags only the first in the alphabet are ever shown: if fewer than ``k`` tags are live,
the ``k`` smallest tags seen so far are sure to fill the list.  So each slide needs its live top and
one short running list, never all tags at all slides.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstat.operators import hashtags as H
from flockstat.operators.durations import duration_us
from flockstat.operators.ordering import top_k_within

SEEN = "slice long, tags array<string>"

#: Slices whose smallest tags are merged in one task before all are.
RUN_SLICES = 1440


def smallest_tags(slices: DataFrame, k: int = 10) -> DataFrame:
    """``slice`` and ``tag`` of the ``k`` smallest tags of every slice."""
    return top_k_within(slices.select("slice", "tag").distinct(), [F.asc("tag")], ["slice"], k).select("slice", "tag")


def seen_tags(smallest: DataFrame, k: int = 10) -> DataFrame:
    """``slice`` and ``tags``: the ``k`` smallest tags seen up to each slice at which they change."""
    from flockstat.session import ship_package

    ship_package(smallest.sparkSession)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(running_smallest(frame, k), columns=["slice", "tags"])

    runs = smallest.groupBy(F.floor(F.col("slice") / RUN_SLICES).alias("run")).applyInPandas(merge, SEEN)
    return runs.select("slice", F.explode("tags").alias("tag")).groupBy(F.lit(0).alias("all")).applyInPandas(merge, SEEN)


def running_smallest(frame: pd.DataFrame, k: int) -> Iterator[tuple[int, list[str]]]:
    """Slices at which the ``k`` smallest tags so far change, with these tags in order."""
    held: list[str] = []
    for at, tags in frame.groupby("slice")["tag"]:
        before = list(held)
        for tag in tags:
            if tag not in held and (len(held) < k or tag < held[-1]):
                insort(held, tag)
                del held[k:]
        if held != before:
            yield at, list(held)


def slide_ends(seen: DataFrame) -> DataFrame:
    """``end`` and ``tags``: the tags of ``seen`` at every slide from the first one to its ``last_end``.

    Ends are numbered like slices.
    """
    following = F.lead("slice").over(Window.partitionBy().orderBy("slice"))
    spans = seen.select("slice", "tags", F.coalesce(following, "last_end").alias("until"))
    return spans.select(F.explode(F.sequence(F.col("slice") + 1, "until")).alias("end"), "tags")


def pad(ends: DataFrame, counts: DataFrame, slide: str = "1 minute", k: int = 10) -> DataFrame:
    """``window_end, rank, tag, n`` at all ``ends``: the top of ``counts``, then seen tags with count zero."""
    top = H.top_hashtags(counts, k, by=["window_end"])
    live = top.groupBy("window_end").agg(F.array_sort(F.collect_list(F.struct("rank", "tag", "n"))).alias("live"))
    slides = ends.select(F.timestamp_micros(F.col("end") * F.lit(duration_us(slide))).alias("window_end"), "tags").join(live, "window_end", "left")
    shown = F.transform(F.coalesce("live", F.array()), lambda row: F.struct(row["tag"].alias("tag"), row["n"].alias("n")))
    expired = F.filter("tags", lambda tag: ~F.coalesce(F.array_contains("live.tag", tag), F.lit(False)))
    rest = F.transform(expired, lambda tag: F.struct(tag.alias("tag"), F.lit(0).cast("long").alias("n")))
    rows = slides.select("window_end", F.posexplode(F.slice(F.concat(shown, rest), 1, k)).alias("at", "row"))
    return rows.select("window_end", (F.col("at") + 1).cast("int").alias("rank"), "row.tag", "row.n")


def padded_top(slices: DataFrame, window: str = "10 minutes", slide: str = "1 minute", k: int = 10) -> DataFrame:
    """``window_end, rank, tag, n`` at every slide from the first to the last window that holds a tag."""
    last = slices.agg((F.max("slice") + duration_us(window) // duration_us(slide)).alias("last_end"))
    seen = seen_tags(smallest_tags(slices, k), k).withColumn("last_end", last.scalar())
    return pad(slide_ends(seen), H.counts_of_slices(slices, window, slide), slide, k)
