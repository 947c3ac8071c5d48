"""Window results that late messages can still change.

``SliceLog`` keeps tag counts per slice of time on disk.  No message is ever too late: it adds to its slice,
and the windows over that slice are counted again.

Results are kept in parts of one hour of window ends.  A part is always computed as a whole and from the log
alone, so a batch that is run again after a crash writes the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.operators import hashtags as H
from flockstat.operators.durations import duration_us
from flockstat.sources.parts import PartLog, gathered

#: Span of a part.
PART_US = 3_600_000_000


class Slides:
    """Numbering of slices, window ends and parts for a window and its slide."""

    def __init__(self, window: str, slide: str):
        self.window, self.slide = window, slide
        self.slide_us = duration_us(slide)
        self.per_window, rest = divmod(duration_us(window), self.slide_us)
        if rest:
            raise ValueError(f"{window} is not a whole number of slides of {slide}")
        self.per_part = max(1, PART_US // self.slide_us)

    def ends_over(self, slices: Iterable[int]) -> set[int]:
        """Ends of all windows that hold one of the ``slices``."""
        return {end for at in slices for end in range(at + 1, at + self.per_window + 1)}

    def parts_of(self, ends: Iterable[int]) -> set[int]:
        return {end // self.per_part for end in ends}

    def end(self, window_end: str = "window_end") -> Column:
        return F.floor(F.unix_micros(window_end) / F.lit(self.slide_us)).cast("long")

    def part(self, end: Column | str) -> Column:
        return F.floor((F.col(end) if isinstance(end, str) else end) / F.lit(self.per_part)).cast("long")


class SliceLog:
    """Tag counts per slice, stored by part and micro-batch under ``path``."""

    def __init__(self, spark: SparkSession, path: str, slides: Slides):
        self.slides = slides
        self.log = PartLog(spark, path, "slice long, tag string, n long", lambda rows: rows.groupBy("slice", "tag").agg(F.sum("n").alias("n")))

    def record(self, tags: DataFrame, batch_id: int) -> list[int]:
        """Add the ``tags`` (``arrival_ts``, ``tag``) of a micro-batch; returns their slices."""
        own = H.slice_hashtag_counts(tags, "arrival_ts", self.slides.slide).persist()
        try:
            slices = sorted(row.slice for row in own.select("slice").distinct().collect())
            if slices:
                self.log.add(gathered(own.withColumn("part", self.slides.part("slice"))), self.slides.parts_of(slices), batch_id)
        finally:
            own.unpersist()
        return slices

    def window_counts(self, parts: Iterable[int]) -> DataFrame:
        """Counts of all windows that end in ``parts``, with their ``part``."""
        slides, parts = self.slides, sorted(parts)
        needed = {at for part in parts for at in range((part * slides.per_part - slides.per_window) // slides.per_part, part + 1)}
        counts = H.counts_of_slices(self.log.read(needed), slides.window, slides.slide)
        return counts.withColumn("part", slides.part(slides.end())).where(F.col("part").isin(parts))

    def last_end(self) -> int | None:
        """End of the latest window that holds a tag."""
        parts = self.log.parts()
        return self.log.read([max(parts)]).agg(F.max("slice")).first()[0] + self.slides.per_window if parts else None
