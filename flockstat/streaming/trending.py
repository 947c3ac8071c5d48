"""Live hashtag trends over the message topic.

Each micro-batch adds its tags to the counts kept per minute, and every window over one of its messages is
ranked again.  A window's rows are there as soon as it holds a tag, and messages that come late, by
however much, correct them.  All a job keeps is written by batch id or by part of time, so a batch that is
repeated after a stop changes nothing.

* ``start_trending`` keeps the top tags of every window,
* ``start_window_counts`` the counts of all tags,
* ``start_slide_reports`` the text report of every slide, silent ones included.

All jobs take a ``folder`` for what they store and a ``checkpoint`` for read positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flockstat.operators import hashtags as H
from flockstat.operators import slides as S
from flockstat.sources.parts import PartTable, gathered
from flockstat.sources.store import TableStore, text_file_replacer
from flockstat.streaming.revisions import SliceLog, Slides

TOP = "window_end timestamp, rank int, tag string, n long"
COUNTS = "window_start timestamp, window_end timestamp, tag string, n long"
REPORTS = "window_end timestamp, report string"

#: Topic name of records that only tell the time.
CLOCK = "clock"


def _publish(reports: DataFrame, ends: Iterable[int], latest: bool, slides: Slides, report_file: str | None, console: bool) -> None:
    """Print the reports of some slides in order and, if the ``latest`` is among them, leave each in the report file."""
    if report_file is None and not console:
        return
    spark = reports.sparkSession
    wanted = spark.createDataFrame([(end,) for end in sorted(ends)], "end long")
    own = reports.join(F.broadcast(wanted), slides.end() == F.col("end")).select("window_end", "report")
    replace = text_file_replacer(spark, report_file) if report_file is not None and latest else None
    for row in own.orderBy("window_end").toLocalIterator():
        if console:
            print(row.report)
        if replace is not None:
            replace(row.report + "\n")


class Trends:
    """The top ``k`` tags of every window, kept up to date under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, window: str = "10 minutes", slide: str = "1 minute"):
        self.k, self.slides = k, Slides(window, slide)
        self.log = SliceLog(spark, f"{folder}/slices", self.slides)
        self.table = PartTable(spark, f"{folder}/top", TOP)

    def update(self, tags: DataFrame, batch_id: int, report_file: str | None = None, console: bool = False) -> None:
        """Add the ``tags`` (``arrival_ts``, ``tag``) of a micro-batch."""
        ends = self.slides.ends_over(self.log.record(tags, batch_id))
        if not ends:
            return
        parts = self.slides.parts_of(ends)
        self.table.replace(gathered(H.top_hashtags(self.log.window_counts(parts), self.k, by=["part", "window_end"])))
        reports = H.render_trend_report(self.table.read(parts))
        _publish(reports, ends, max(ends) == self.log.last_end(), self.slides, report_file, console)


def _tags(messages: DataFrame) -> DataFrame:
    return H.explode_hashtags(H.message_texts(messages), keep=["arrival_ts"])


def _start(messages: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_trending(messages: DataFrame, folder: str, checkpoint: str, report_file: str | None = None, k: int = 10,
                   window: str = "10 minutes", slide: str = "1 minute", trigger: dict | None = None, console: bool = True) -> StreamingQuery:
    """Keep the top ``k`` tags of every window, print each report that changes and leave the latest in ``report_file``."""
    trends = Trends(messages.sparkSession, folder, k, window, slide)
    return _start(messages, lambda batch, batch_id: trends.update(_tags(batch), batch_id, report_file, console), checkpoint, trigger)


def read_top(spark: SparkSession, folder: str) -> DataFrame:
    """``window_end, rank, tag, n`` as kept by ``start_trending``."""
    return PartTable(spark, f"{folder}/top", TOP).read()


def start_window_counts(messages: DataFrame, folder: str, checkpoint: str, window: str = "10 minutes", slide: str = "1 minute",
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the counts of all tags in every window."""
    slides = Slides(window, slide)
    log = SliceLog(messages.sparkSession, f"{folder}/slices", slides)
    table = PartTable(messages.sparkSession, f"{folder}/counts", COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = slides.parts_of(slides.ends_over(log.record(_tags(batch), batch_id)))
        if parts:
            table.replace(gathered(log.window_counts(parts)))

    return _start(messages, handle, checkpoint, trigger)


def read_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, window_end, tag, n`` as kept by ``start_window_counts``."""
    return PartTable(spark, f"{folder}/counts", COUNTS).read()


class SlideReports:
    """The padded report of every slide since the first tag, kept up to date under ``folder``.

    Beside the counts it keeps the smallest tags seen so far, which fill short lists, as one version per batch.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10, window: str = "10 minutes", slide: str = "1 minute"):
        self.spark, self.k, self.slides = spark, k, Slides(window, slide)
        self.log = SliceLog(spark, f"{folder}/slices", self.slides)
        self.store = TableStore(spark, folder)
        self.table = PartTable(spark, f"{folder}/reports", REPORTS)

    def _seen_before(self, batch_id: int) -> DataFrame:
        earlier = [version for version in self.store.versions("seen") if version < batch_id]
        schema = S.SEEN + ", last_end long"
        return self.store.read_version("seen", earlier[-1]).select("slice", "tags", "last_end") if earlier else self.spark.createDataFrame([], schema)

    def update(self, messages: DataFrame, batch_id: int, report_file: str | None = None, console: bool = False) -> None:
        """Add a micro-batch of ``messages``; those of topic ``CLOCK`` only move the slides on."""
        slides = self.slides
        tags = _tags(messages.where(F.col("topic").isNull() | (F.col("topic") != CLOCK)))
        clock = messages.where(F.col("topic") == CLOCK).agg(F.max("timestamp").alias("now")).select(slides.end("now")).first()[0]
        slices = self.log.record(tags, batch_id)
        before = self._seen_before(batch_id)
        reached = before.agg(F.max("last_end")).first()[0]
        if not slices and (reached is None or clock is None or clock <= reached):
            return
        last = max(end for end in (reached, clock, *(at + slides.per_window for at in slices[-1:])) if end is not None)
        own = S.smallest_tags(H.slice_hashtag_counts(tags, "arrival_ts", slides.slide), self.k)
        seen = S.seen_tags(before.select("slice", F.explode("tags").alias("tag")).unionByName(own), self.k)
        seen = self.store.write_version("seen", batch_id, seen.withColumn("last_end", F.lit(last)))
        # Slides with other tags to fill up with, slides over the new messages, and those that time has passed since.
        changed = seen.join(before, ["slice", "tags"], "left_anti").agg(F.min("slice")).first()[0]
        fresh = slides.ends_over(slices) | set(range((slices[0] if reached is None else reached) + 1, last + 1))
        parts = slides.parts_of(fresh if changed is None else fresh | set(range(changed + 1, last + 1)))
        ends = S.slide_ends(seen).where(slides.part("end").isin(sorted(parts)))
        reports = H.render_trend_report(S.pad(ends, self.log.window_counts(parts), slides.slide, self.k))
        self.table.replace(gathered(reports.withColumn("part", slides.part(slides.end()))))
        _publish(self.table.read(parts), fresh, max(fresh) == last, slides, report_file, console)


def start_slide_reports(messages: DataFrame, folder: str, checkpoint: str, report_file: str | None = None, k: int = 10,
                        window: str = "10 minutes", slide: str = "1 minute", ticks: DataFrame | None = None,
                        trigger: dict | None = None, console: bool = True) -> StreamingQuery:
    """Keep, print and leave in ``report_file`` the report of every slide, silent ones included.

    Slides run up to the last window that holds a tag.  A stream of ``ticks`` (``timestamp``), such as
    Spark's rate source, moves them on while no messages come.
    """
    reports = SlideReports(messages.sparkSession, folder, k, window, slide)
    feed = messages.select("topic", "timestamp", "offset", "value")
    if ticks is not None:
        feed = feed.unionByName(ticks.select(F.lit(CLOCK).alias("topic"), "timestamp"), allowMissingColumns=True)
    return _start(feed, lambda batch, batch_id: reports.update(batch, batch_id, report_file, console), checkpoint, trigger)


def read_slide_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``window_end, report`` as kept by ``start_slide_reports``."""
    return PartTable(spark, f"{folder}/reports", REPORTS).read()
