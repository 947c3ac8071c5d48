"""Rule-based quality filter: counts of the text, then an n-gram likelihood ratio.

The n-grams are words and adjacent word pairs.  Two multinomials, one of trusted texts and one of the
whole corpus, give each n-gram a log-likelihood ratio; a document is judged by its mean ratio.  N-grams are hashed
to shared counts, whose number grows with the corpus, but slowly, so that the ratios can be broadcast.  The more n-grams
share a count, the closer all ratios come to 0.  So the threshold is not fixed: it lies where nearly all trusted
texts pass that were held out of the counts.  Everything is built-in column functions.

Null texts count as empty.  Every input row gives one row; extra columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import id_remainder, let, read_table, stored

#: Occurrences added to each n-gram, of which trusted texts get their share: rare n-grams say little.
PRIOR = 4

#: Shared counts are the fourth root of the corpus's bytes, times this, as a power of two, but never fewer than these.
BUCKETS_PER_ROOT, LEAST_BUCKETS = 2_500, 1 << 18

#: One in this many trusted documents is held out to set the threshold.
HELD_OUT = 5

#: Share of held-out trusted documents below the threshold, before it is lowered by ``MARGIN`` of their median's distance.
LOWEST, MARGIN = 0.01, 0.1

#: Trusted ids that are broadcast, at most.
BROADCAST_ROWS = 1_000_000

#: Fewest words, and the greatest share (in hundredths) of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30

REPEAT_WINDOW = 8

_SPACE = r"[\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, _SPACE), "")


def _covered(hashes: Column, window: int) -> Column:
    """How many words lie in the windows whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    places = let(placed, lambda p: F.transform(
        F.filter(p, lambda x, i: F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))),
        lambda x: x["at"]))
    return F.aggregate(F.sort_array(places), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), lambda seen, at: F.struct(
        (at + window).alias("end"), (seen["total"] + F.least(F.lit(window), at + window - seen["end"])).alias("total")))["total"]


def _repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of words that occurs twice or more."""
    hashes = F.when(F.size(words) > window, F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, window))))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h, window)).otherwise(0)).cast("long")


def _counts(text: Column, words: Column) -> list[Column]:
    """The counts that the fixed rules look at."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return [
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words")]


def _ngrams(words: Column, buckets: int) -> Column:
    """Count that every word and every pair of adjacent words belongs to; the last word's pair is with the end."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets))),
        F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(buckets)))))


def bucket_count(docs: DataFrame) -> int:
    """How many counts the n-grams of ``docs`` share."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return max(LEAST_BUCKETS, 1 << round(math.log2(BUCKETS_PER_ROOT * size**0.25)))


def _small_broadcast(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """``ngram`` and ``ratio``, the log-likelihood ratio of trusted texts to all of ``docs``, for every n-gram that occurs.

    ``trusted`` lists the ``doc_id`` of trusted texts.  Without any, all ratios are 0.
    """
    ids = trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    marked = docs.join(_small_broadcast(ids), "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(0)))
    ngrams = let(text_words(F.coalesce(F.col("text"), F.lit(""))), lambda words: _ngrams(words, buckets))
    counts = stored(marked.select("trusted", F.explode(ngrams).alias("ngram")).groupBy("ngram").agg(
        F.count("*").alias("corpus"), F.sum("trusted").alias("target")), "ngram-counts")
    corpus, target = counts.agg(F.sum("corpus"), F.sum("target")).first()
    share = (target or 0) / (corpus or 1)
    ratio = F.log((F.col("target") + PRIOR * share) / (share * (F.col("corpus") + PRIOR))) if share else F.lit(0.0)
    return counts.select("ngram", ratio.cast("float").alias("ratio"))


def judge(docs: DataFrame, trusted: DataFrame, buckets: int | None = None) -> DataFrame:
    """Counts, mean likelihood ratio and verdict for every row of ``docs``.

    Without trusted documents to hold out, all rows that pass the fixed rules are kept.
    """
    buckets = buckets or bucket_count(docs)
    held_out = id_remainder("doc_id", HELD_OUT) == 0
    ratios = likelihood_ratios(docs, trusted.where(~held_out), buckets)
    text, key = F.coalesce(F.col("text"), F.lit("")), F.xxhash64("doc_id", "text").alias("key")
    ngrams = let(text_words(text), lambda words: _ngrams(words, buckets))
    # The key is hashed before the rows multiply.
    means = docs.select(key, ngrams.alias("ngrams")).select("key", F.explode("ngrams").alias("ngram")).join(F.broadcast(ratios), "ngram").groupBy("key").agg(F.avg("ratio").alias("ratio"))
    found = let(text_words(text), lambda words: F.struct(*_counts(text, words)))
    rows = docs.select(key, "doc_id", found.alias("found")).select("key", "doc_id", "found.*")
    scored = stored(rows.join(means, "key", "left").withColumn("ratio", F.coalesce("ratio", F.lit(0.0))), "ngram-scores")
    known = scored.where(F.col("n_words") >= LEAST_WORDS).join(trusted.where(held_out).select("doc_id").distinct(), "doc_id", "left_semi")
    low, middle = known.agg(F.percentile_approx("ratio", F.lit(LOWEST)), F.percentile_approx("ratio", F.lit(0.5))).first()
    threshold = float("-inf") if low is None else low - MARGIN * (middle - low)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("ratio") >= threshold)).alias("kept"), "ratio")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """All documents labelled as good."""
    return labels.where("quality = 1").select("doc_id")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return judge(read_table(spark, root, "documents"), trusted_documents(read_table(spark, root, "labels")))
