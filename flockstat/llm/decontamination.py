"""Finding benchmark passages in training texts.

Every window of 13 benchmark words becomes a 128-bit hash, and the set of windows is
broadcast.  Scanning a document takes two steps inside its own row: a position is a candidate if
its first two words start some window, and only candidates have their whole window hashed and
looked up, by its first 64 bits and verified by the rest.  A benchmark of any size works: beyond
``SCAN_STARTS`` different window starts the texts are scanned in several passes.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased.  Benchmark
items with fewer words are one window of their own length.  All of this is built-in column
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import ascii_lower, let, read_table, stored

WINDOW_WORDS = 13

#: Different window starts (pairs of words) looked for in one pass.
SCAN_STARTS = 20_000

#: A document is contaminated once one in so many of its words is hit.
WORDS_PER_HIT = 20

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """The text's words, in order; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _NO_WORD), "")


def _window(words: Column, start: Column, length: int | Column) -> Column:
    part = F.slice(words, start, length)
    return F.struct(F.xxhash64(part).alias("h"), F.xxhash64(F.lit(1), part).alias("check"))


def _start(words: Column, i: Column, length: int | Column) -> Column:
    """Hash of the first two words of a window, or of its only word."""
    first, second = F.get(words, i - 1), F.get(words, i)
    return F.xxhash64(first, F.when(F.lit(length) > 1, second) if isinstance(length, int) else F.when(length > 1, second))


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``start``, ``h``, ``check``, ``length`` and the sorted ``items`` of each distinct benchmark window."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), item_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = words.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    windows = words.select("item_id", "length", F.explode(let(F.col("words"), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - F.col("length") + 1),
        lambda i: F.struct(_start(w, i, F.col("length")).alias("start"), _window(w, i, F.col("length")).alias("hash"))))).alias("w"))
    return (windows.groupBy("w.start", "w.hash.h", "w.hash.check", "length")
            .agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def _candidates(words: Column, lengths: dict[int, list[int]]) -> Column:
    """Place, length and hashes of the windows that start like a benchmark window of their length."""
    last = F.size(words)

    def of(length: int, starts: list[int]) -> Column:
        places = F.when(last >= length, F.sequence(F.lit(1), last - (length - 1)))
        known = F.filter(places, lambda i: _start(words, i, length).isin(starts))
        return F.coalesce(F.transform(known, lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), _window(words, i, length).alias("hash"))),
                          F.array().cast("array<struct<at:int,length:int,hash:struct<h:bigint,check:bigint>>>"))

    return F.concat(*[of(length, starts) for length, starts in lengths.items()])


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                      words_per_hit: int = WORDS_PER_HIT, scan_starts: int = SCAN_STARTS) -> DataFrame:
    """Per row of ``docs``: words, words hit, items found and whether it is contaminated.

    ``n_items`` counts the items with a window in the text and ``items`` lists them.  Texts that
    are null or have no words are clean; repeated rows are judged one by one; extra
    columns are ignored.  Without benchmark windows every text is clean.
    """
    windows = stored(benchmark_windows(items, window_words), "benchmark-windows")
    passes = max(1, -(-windows.select("start").distinct().count() // scan_starts))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")

    def scan(part: int) -> DataFrame:
        own = windows.where(F.pmod("start", F.lit(passes)) == part)
        lengths: dict[int, list[int]] = {window_words: []}
        for found in own.select("length", "start").distinct().toLocalIterator():  # scan_starts at most, give or take
            lengths.setdefault(found.length, []).append(found.start)
        scanned = let(item_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _candidates(w, lengths).alias("windows")))
        rows = texts.select("row", "doc_id", scanned.alias("found")).select("row", "doc_id", "found.n_words", F.explode_outer("found.windows").alias("w"))
        rows = rows.select("row", "doc_id", "n_words", "w.at", "w.length", "w.hash.h", "w.hash.check")
        return rows.join(F.broadcast(own.drop("start")), ["h", "check", "length"], "left")

    hits = reduce(DataFrame.unionByName, [scan(part) for part in range(passes)])
    place = F.when(F.col("items").isNotNull(), F.struct("at", "length"))
    grouped = hits.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set(place)).alias("places"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    nothing = F.struct(F.lit(1).alias("end"), F.lit(0).alias("total"))
    covered = F.aggregate("places", nothing, lambda seen, x: F.struct(
        F.greatest(seen["end"], x["at"] + x["length"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(seen["end"], x["at"]))).alias("total")))
    counted = grouped.select("doc_id", "n_words", covered["total"].cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items")
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of all documents, with a digest of the items found."""
    found = benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
