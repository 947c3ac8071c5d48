"""Phrases whose words belong together, mined by partitioning (SON).

Phrases of up to ``LONGEST`` words that occur ``support`` times are found in two rounds.  First the
input is cut into ``SHARDS`` shards, and each is mined completely at a support lowered in proportion: a
phrase that reaches the full support reaches the lowered one in some shard.  A shard is a share of
the input's partitions, however many these are, so its support stays useful on a corpus of any size.  Then
all phrases found in any shard are counted exactly in the whole corpus.

Mining goes by length, as a phrase can only be frequent if its parts are.  What is frequent so far is
sent to the next scan as a bitmap of hashes, of bounded size.  Where hashes collide, the scan counts more phrases
than it has to; none is lost, and the last count is by the words themselves.

A phrase scores by the weakest of its cuts in two: twice its count over those of the parts, in
millionths.  Phrases that mostly occur inside one longer phrase are left to that one.

Null texts have no words and a null language is ``und``.  Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, stored
from flockstat.operators.ordering import top_k_within
from flockstat.session import ship_package

#: Words of a phrase, least occurrences and shards of the first round.
LONGEST, SUPPORT, SHARDS = 4, 30, 5

#: Share (in hundredths) of a phrase's occurrences inside one longer phrase from which on it is left out.
ABSORBED = 80

#: Words counted together inside a task, and bits of a bitmap at most (32 MB).
CHUNK_WORDS, BITMAP_BITS = 2_000_000, 1 << 28

_BREAK = b"\xff"  # never part of UTF-8
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)

#: Copies of a single word's count, which very many phrases may look up.
SALTS = 8


class Chunk:
    """Numbered words of some texts: ``ids`` in order, 0 between pieces, and each word with its language."""

    def __init__(self, ids: np.ndarray, words: list[tuple[str, bytes]]):
        from xxhash import xxh32_intdigest, xxh64_intdigest

        self.ids, self.words = ids, words
        seeds = {lang: xxh32_intdigest(lang.encode()) for lang in {lang for lang, _ in words}}
        self.hashes = np.array([xxh64_intdigest(word, seeds[lang]) for lang, word in words], np.uint64)

    def phrases(self, frequent: Bitmap | None, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Phrases up to ``longest`` words: their length, first places, hashes and counts.

        All their parts of up to ``known`` words are ``frequent``.  A phrase is numbered by the numbers of its
        first and its last part, which overlap.
        """
        numbers, hashes = self.ids.copy(), self.hashes[self.ids]
        for length in range(1, longest + 1):
            if length > 1:
                own = self.hashes[self.ids[length - 1:]]
                alive = (numbers[:-1] > 0) & (numbers[1:] > 0)
                numbers = np.where(alive, numbers[:-1] << 32 | numbers[1:], 0)
                hashes = joined(hashes[:-1], own)
            places = np.flatnonzero(numbers)
            number, found = pd.factorize(numbers[places])
            first = np.empty(len(found), np.int64)
            first[number[::-1]] = places[::-1]
            yield length, first, hashes[first], np.bincount(number, minlength=len(found))
            kept = frequent.holds(hashes[first]) if length <= known else True
            numbers[places] = np.where(kept, np.arange(1, len(found) + 1), 0)[number]

    def text(self, place: int, length: int) -> tuple[str, str]:
        """Language and words of the phrase at ``place``."""
        own = [self.words[i] for i in self.ids[place:place + length]]
        return own[0][0], b" ".join(word for _, word in own).decode("utf-8", "replace")


def joined(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + word
    return mixed ^ mixed >> np.uint64(32)


class Bitmap:
    """A set of hashes as bits; other hashes may seem to be in it, too."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(8 * len(self.bits) - 1)
        return self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def bitmap_of(hashes: DataFrame, most_bits: int = BITMAP_BITS) -> Bitmap:
    """The ``hash`` column as a bitmap of 16 bits per row, up to ``most_bits``."""
    bits = min(most_bits, max(1 << 15, 1 << (16 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    parts = (hashes.select(F.call_function("bitmap_bucket_number", place).alias("part"), F.call_function("bitmap_bit_position", place).alias("bit"))
             .groupBy("part").agg(F.call_function("bitmap_construct_agg", "bit").alias("bits")))
    found = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        found[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return Bitmap(found)


def chunks(batches: Iterable[pa.RecordBatch], most: int = CHUNK_WORDS) -> Iterator[Chunk]:
    """The batches' words, numbered in chunks of about ``most``."""
    held, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if not size:
                ids = count(1)
                number = defaultdict(lambda: defaultdict(ids.__next__))
            own = number[lang]
            own[_BREAK] = 0
            words = text.translate(_FOLD).replace(b"\n", b" \xff ").split()
            words.append(_BREAK)
            held.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= most:
                yield _chunk(held, number)
                held, size = [], 0
    if held:
        yield _chunk(held, number)


def _chunk(held: list[np.ndarray], number: dict[str, dict[bytes, int]]) -> Chunk:
    words = [("", _BREAK)] * (1 + sum(len(own) - 1 for own in number.values()))
    for lang, own in number.items():
        for word, i in own.items():
            if i:
                words[i] = (lang, word)
    return Chunk(np.concatenate(held), words)


def _scan(docs: DataFrame, found: Callable[[Chunk], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(lambda batches: (batch for chunk in chunks(batches) for batch in found(chunk)), schema)


def _mined(docs: DataFrame, lengths: range, frequent: Broadcast | None, support: int, shards: int) -> DataFrame:
    """``hash`` of all phrases of some ``lengths`` that are frequent in a shard."""
    def count_hashes(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        for length, _, hashes, counts in chunk.phrases(frequent and frequent.value, lengths[0] - 1, lengths[-1]):
            if length in lengths:
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    rows = _scan(docs, count_hashes, "hash long, n long").withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(shards)))
    local = rows.groupBy("hash", "shard").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-support // shards))
    return local.select("hash").distinct()


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, shards: int = SHARDS, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases with at least ``support`` occurrences.

    The phrase of no words counts every word of its language.
    """
    context = docs.sparkSession.sparkContext
    found, frequent = None, None
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        own = stored(_mined(docs, lengths, frequent, support, shards), "frequent-hashes")
        found = own if found is None else found.unionByName(own)
        frequent = context.broadcast(bitmap_of(found))

    def count_phrases(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for (lang, _), n in zip(chunk.words[1:], np.bincount(chunk.ids).tolist()[1:]):
            totals[lang] += n
        rows = [(lang, "", 0, n) for lang, n in totals.items()]
        for length, first, hashes, counts in chunk.phrases(frequent.value, longest, longest):
            held = frequent.value.holds(hashes)
            rows += [(*chunk.text(place, length), length, n) for place, n in zip(first[held].tolist(), counts[held].tolist())]
        for start in range(0, len(rows), 100_000):
            columns = zip(*rows[start:start + 100_000])
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                                             ["lang", "phrase", "words", "n"])

    counted = _scan(docs, count_phrases, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("words") == 0))


def _cut(start: Column | int, length: Column | int) -> Column:
    """Some words of the phrase, joined."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def without_absorbed(phrases: DataFrame, share: int = ABSORBED) -> DataFrame:
    """``phrases`` but those with ``share`` hundredths of their occurrences, or more, inside one longer phrase."""
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: F.struct(_cut(start, length).alias("phrase"), length.alias("words"))))))
    longer = phrases.where("words > 2").select("lang", inner.alias("inner"), F.col("n").alias("longer")).select("lang", "inner.*", "longer")
    own = phrases.where("words > 1").select("lang", "phrase", "words", "n").unionByName(longer, allowMissingColumns=True)
    both = own.groupBy("lang", "phrase", "words").agg(F.max("n").alias("n"), F.max("longer").alias("longer"))
    wide = lambda name, times: F.lit(times).cast("decimal(3,0)") * F.col(name).cast("decimal(19,0)")
    return both.where(F.col("longer").isNull() | (wide("longer", 100) < wide("n", share))).drop("longer")


def collocations(phrases: DataFrame, share: int = ABSORBED) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of all phrases of two and more words.

    ``phrases`` are those of ``frequent_phrases``.  ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut.
    """
    salt = lambda own: F.when(F.size(F.split(own, " ")) == 1, F.pmod(F.xxhash64("lang", "phrase"), F.lit(SALTS))).otherwise(0).cast("int")
    counts = phrases.where("words > 0").withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(F.col("words") == 1, SALTS - 1).otherwise(0))))
    side = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("salt").alias(f"{name}_salt"), F.col("n").alias(name))
    cuts = without_absorbed(phrases, share).select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _cut(1, F.col("k")).alias("l_part"), _cut(F.col("k") + 1, F.col("words")).alias("r_part"))
    cuts = cuts.withColumn("l_salt", salt("l_part")).withColumn("r_salt", salt("r_part"))
    for name in ("l", "r"):
        cuts = cuts.join(side(name), ["lang", f"{name}_part", f"{name}_salt"])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def top_collocations(docs: DataFrame, most: int = 2000, support: int = SUPPORT) -> DataFrame:
    """Each language's ``most`` best phrases, with its number of words ``n``."""
    phrases = stored(frequent_phrases(docs, support), "frequent-phrases")
    best = top_k_within(collocations(phrases), [F.desc("score"), F.desc("a"), F.asc("phrase")], ["lang"], most, pos="rank")
    totals = phrases.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language of all documents."""
    return top_collocations(read_table(spark, root, "documents"))
