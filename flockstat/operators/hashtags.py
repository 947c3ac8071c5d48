"""Hashtag extraction, counting, ranking and windowed trends.

Tags are the space-separated tokens (U+0020 only) that start with ``#``, kept
exactly as written; see ``flockstat.functions.text``.  Counting happens after
the filter, so only tag rows reach the shuffle, and every count is a partial
(map-side) plus final hash aggregate, which keeps a very busy tag cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockstat.functions.text import hashtags_of, tokens_of
from flockstat.operators.durations import duration_us
from flockstat.operators.ordering import number_rows, top_k_within

# Heading of the plain-text trend report; it names ten tags whatever the count.
REPORT_HEADING = "\nTop 10 hashtags:\n"


def rank_order() -> list:
    """Ranking order of tag counts: n descending, then tag ascending (code points)."""
    return [F.desc("n"), F.asc("tag")]


def message_texts(messages: DataFrame) -> DataFrame:
    """Topic records as ``(offset, arrival_ts, text)``; key, topic and partition dropped.

    The value is decoded as UTF-8; null stays null and nothing is trimmed.
    """
    return messages.select(
        F.col("offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("text"))


def tokenize(df: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty space-separated token: ``keep..., pos, token``.

    ``pos`` is the 1-based position among the non-empty pieces of the text.
    """
    exploded = df.select(*keep, F.posexplode(tokens_of(text)).alias("__p", "token"))
    return exploded.select(*keep, (F.col("__p") + 1).cast("int").alias("pos"), "token")


def tag_occurrences(df: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence with its token position: ``keep..., pos, tag``."""
    return (tokenize(df, text, keep)
            .where(F.col("token").startswith("#"))
            .withColumnRenamed("token", "tag"))


def explode_hashtags(df: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence, without positions: ``keep..., tag``."""
    return df.select(*keep, F.explode(hashtags_of(text)).alias("tag"))


def count_hashtags(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per tag (and per ``by`` keys): ``by..., tag, n``."""
    return tags.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def rank_hashtags(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: n descending, then tag ascending in code point order; 1.. without ties.

    Without ``by`` the ranking is global and spread over range partitions.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*rank_order())
        return counts.withColumn("rank", F.row_number().over(w))
    return number_rows(counts, rank_order(), pos="rank").withColumn("rank", F.col("rank").cast("int"))


def top_hashtags(counts: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` tags by rank (per ``by`` group): ``by..., rank, tag, n``."""
    if by:
        top = top_k_within(counts, rank_order(), by, k, pos="rank")
    else:
        # Each partition keeps its own k best before the single merge step.
        best = counts.orderBy(*rank_order()).limit(k)
        top = best.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(*rank_order())))
    return top.select(*by, F.col("rank").cast("int").alias("rank"), "tag", "n")


def _floor_div(x, d: int):
    """Floor of ``x / d`` for a long ``x``; exact because ``x - pmod(x, d)`` is a multiple of d."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def sliding_hashtag_counts(tags: DataFrame, ts: str = "arrival_ts", window: str = "10 minutes",
                           slide: str = "1 minute") -> DataFrame:
    """Tag counts per ``[start, start + window)`` window, one window per ``slide``.

    Windows are aligned to the epoch.  Returns ``window_start, window_end, tag,
    n`` for windows and tags with at least one occurrence.

    When the window is a whole number of slides, occurrences are first counted
    per (slide slice, tag) and each slice count is then added to the windows
    covering it, so the fan-out to overlapping windows happens after the
    map-side reduction instead of once per occurrence.
    """
    w_us, s_us = duration_us(window), duration_us(slide)
    if w_us % s_us:
        win = F.window(ts, window, slide)
        return (tags.groupBy(win.alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n"))
    return counts_of_slices(slice_hashtag_counts(tags, ts, slide), window, slide)


def slice_hashtag_counts(tags: DataFrame, ts: str = "arrival_ts", slide: str = "1 minute") -> DataFrame:
    """Tag counts per ``slide``-long slice of time: ``slice, tag, n``; slices are numbered from the epoch."""
    slice_no = _floor_div(F.unix_micros(ts), duration_us(slide)).alias("slice")
    return tags.groupBy(slice_no, "tag").agg(F.count(F.lit(1)).alias("n"))


def counts_of_slices(slices: DataFrame, window: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Sliding-window counts from counts per slice, which may list a slice and tag several times."""
    w_us, s_us = duration_us(window), duration_us(slide)
    covering = slices.select(
        F.explode(F.sequence(F.col("slice") - F.lit(w_us // s_us - 1), F.col("slice"))).alias("__first"), "tag", "n")
    counted = covering.groupBy("__first", "tag").agg(F.sum("n").alias("n"))
    start_us = F.col("__first") * F.lit(s_us)
    return counted.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(w_us)).alias("window_end"),
        "tag", "n")


def tumbling_hashtag_counts(tags: DataFrame, ts: str = "arrival_ts", window: str = "10 minutes") -> DataFrame:
    """Tag counts per consecutive, non-overlapping epoch-aligned window."""
    return sliding_hashtag_counts(tags, ts, window, window)


def retained_hashtag_counts(counts: DataFrame, slide: str = "1 minute") -> DataFrame:
    """Window counts where a tag, once seen, keeps a zero row in every later window.

    For each tag, one row for every window end from its first window through
    the latest window end of the input: ``window_end, tag, n`` (0 when absent).
    Each count also yields the zero rows up to the tag's next count.
    The output grows as tags times windows, so bound the input's time range.
    """
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(duration_us(slide) / 1e6))
    last_end = counts.select(F.max("window_end")).scalar()
    following = F.lead("window_end").over(Window.partitionBy("tag").orderBy("window_end")) - step
    spans = counts.select("window_end", "tag", "n", F.coalesce(following, last_end).alias("__until"))
    ends = F.posexplode(F.sequence("window_end", "__until", step)).alias("__i", "window_end")
    return spans.select(ends, "tag", "n").select(
        "window_end", "tag", F.when(F.col("__i") == 0, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n"))


def new_hashtags(tags: DataFrame, ts: str = "arrival_ts", window: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Tags first seen in each sliding window: ``window_start, window_end, tag, first_offset``.

    A tag's first message is its earliest by ``ts``, then by ``offset``; the search for it is one
    minimum per tag, so a busy tag is one row per task.
    """
    firsts = tags.groupBy("tag").agg(F.min(F.struct(ts, "offset")).alias("__first")).select("tag", f"__first.{ts}", "__first.offset")
    windows = firsts.select(F.window(ts, window, slide).alias("w"), "tag", F.col("offset").alias("first_offset"))
    return windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "first_offset")


def render_trend_report(top: DataFrame, by: str = "window_end") -> DataFrame:
    """Plain-text report per window: heading, then one ``(n,tag)`` line per rank.

    Only the top rows of each window are gathered, so the list per row is
    bounded by k.
    """
    rows = top.groupBy(by).agg(F.array_sort(F.collect_list(F.struct("rank", "n", "tag"))).alias("__rows"))
    lines = F.transform("__rows", lambda r: F.concat(F.lit("("), r["n"].cast("string"), F.lit(","),
                                                     r["tag"], F.lit(")\n")))
    return rows.select(by, F.concat(F.lit(REPORT_HEADING), F.array_join(lines, "")).alias("report"))


def latest_report_file(reports: DataFrame, by: str = "window_end") -> DataFrame:
    """The report file after the last slide: latest window, report plus a final newline."""
    last = reports.orderBy(F.desc(by)).limit(1)
    return last.select(by, F.concat("report", F.lit("\n")).alias("file_text"))


def approx_distinct_per_day(tags: DataFrame, ts: str = "arrival_ts", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags per UTC day: ``day, distinct_est``."""
    return (tags.groupBy(F.to_date(ts).alias("day"))
            .agg(F.approx_count_distinct("tag", rsd).cast("double").alias("distinct_est")))


def approx_top_hashtags(texts: DataFrame, k: int = 10, tracked: int = 10_000, text: str = "text") -> DataFrame:
    """Estimated top ``k`` tags: ``rank, tag, n_est``.

    One frequent-items sketch per task, merged at the end, so no more than the tracked tags are
    shuffled however many there are.  An estimate is off by at most ``3.5 / tracked`` of all
    occurrences, and exact while there are fewer tags than that.
    """
    tags = texts.select(F.explode(hashtags_of(F.col(text))).alias("tag"))
    best = tags.agg(F.call_function("approx_top_k", "tag", F.lit(k), F.lit(tracked)).alias("best")).select(F.inline("best"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy().orderBy(F.desc("count"), F.asc("item"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), F.col("item").alias("tag"), F.col("count").alias("n_est"))


def rising_hashtags(counts: DataFrame, slide: str = "1 minute", k: int = 10) -> DataFrame:
    """Per window, the ``k`` tags that grew most since the window one slide earlier.

    ``window_end, rank, tag, n, prev_n, delta``; ranked by delta descending,
    then n descending, then tag.  Only tags present in the window compete.
    """
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(duration_us(slide) / 1e6))
    by_tag = Window.partitionBy("tag").orderBy("window_end")
    adjacent = F.lag("window_end").over(by_tag) + step == F.col("window_end")
    joined = (counts.select("window_end", "tag", "n", F.when(adjacent, F.lag("n").over(by_tag)).otherwise(F.lit(0)).cast("long").alias("prev_n"))
              .withColumn("delta", F.col("n") - F.col("prev_n")))
    top = top_k_within(joined, [F.desc("delta"), F.desc("n"), F.asc("tag")], ["window_end"], k, pos="rank")
    return top.select("window_end", F.col("rank").cast("int").alias("rank"), "tag", "n", "prev_n", "delta")


def trending_periods(top: DataFrame, slide: str = "1 minute") -> DataFrame:
    """Every unbroken run of windows in which a tag is among ``top`` (``window_end, rank, tag, n``).

    ``tag, first_window_end, last_window_end, windows, best_rank, peak_n``.  A tag has one row per window at most, so
    even one that is always there is a short group.
    """
    end = F.unix_micros("window_end") / F.lit(duration_us(slide))
    # Within a run, the end and the row number grow alike.
    run = (end - F.row_number().over(Window.partitionBy("tag").orderBy("window_end"))).cast("long")
    runs = top.withColumn("__run", run).groupBy("tag", "__run").agg(
        F.min("window_end").alias("first_window_end"), F.max("window_end").alias("last_window_end"), F.count("*").alias("windows"),
        F.min("rank").alias("best_rank"), F.max("n").alias("peak_n"))
    return runs.drop("__run")


def related_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags closest to each tag by use in the same tweets: ``tag, rank, related, together, closeness``.

    ``closeness`` is the share of tweets with either tag that hold both.  Each pair of tags is counted
    in one order only, with map-side combining, and turned round after the count.
    """
    sets = tweets.select(F.array_sort(F.array_distinct(hashtags_of("text"))).alias("tags"))
    n = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = (sets.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "a"))
             .select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))
    counted = (pairs.join(n.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a")
               .join(n.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b")
               .withColumn("closeness", F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))))
    ways = F.explode(F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")),
                             F.struct(F.col("b").alias("tag"), F.col("a").alias("related")))).alias("way")
    both = counted.select(ways, "together", "closeness").select("way.*", "together", "closeness")
    top = top_k_within(both, [F.desc("closeness"), F.asc("related")], ["tag"], k, pos="rank")
    return top.select("tag", F.col("rank").cast("int").alias("rank"), "related", "together", "closeness")


def hashtag_spread(uses: DataFrame, edges: DataFrame) -> DataFrame:
    """How many authors of each tag took it up after an account they follow: ``tag, authors, reached``.

    ``uses`` has ``tag, username, created_ts``; ``edges`` the distinct ``follower, followee`` pairs.
    Uses shrink to one row per tag and author before they meet the follow graph, and then meet by
    tag and account together, so a tag that everybody uses is spread over all tasks.
    """
    first = uses.where(F.col("username").isNotNull()).groupBy("tag", "username").agg(F.min("created_ts").alias("since"))
    sources = first.select("tag", F.col("username").alias("followee"), F.col("since").alias("earlier"))
    reached = (first.join(edges.withColumnRenamed("follower", "username"), "username")
               .join(sources, ["tag", "followee"]).where("earlier < since")
               .select("tag", "username", F.lit(1).alias("hit")).distinct())
    return first.join(reached, ["tag", "username"], "left").groupBy("tag").agg(
        F.count(F.lit(1)).alias("authors"), F.count("hit").alias("reached"))
