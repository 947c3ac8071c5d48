"""Toxicity scores by the nearest labelled texts.

Terms are words and word beginnings (inflected forms share them) whose presence goes with the label.  Labelled
texts that hold such terms become unit TF-IDF vectors in an inverted index, cut into blocks
that know each term's greatest weight.  A text's nearest examples by cosine are found exactly: blocks
are visited from the highest possible score down, until no block can beat what is found.
Neighbours vote with their similarity, and isotonic calibration on the examples themselves,
each without its own vote, turns votes into scores.

At most ``LABELLED_DOCUMENTS`` labelled texts are examples; every text is scored whole, null ones as
empty.  Without labels every score is 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.calibration import BINS, bin_of, isotonic
from flockstat.llm.common import id_remainder, labelled_texts, read_table, stored

#: Labelled texts used as examples, and terms of the vocabulary, at most.
LABELLED_DOCUMENTS, TERMS = 20_000, 5_000

#: A term must be this many times likelier in one class, with this log-likelihood ratio.
LEAST_LIFT, LEAST_RATIO = 10.0, 15.0

NEIGHBOURS, BLOCK = 16, 64

#: Lengths of the word beginnings that are terms.
BEGINNINGS = (4, 5, 6, 7)

_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str) -> list[str]:
    """Lower-cased words and, marked by a hyphen, their beginnings."""
    words = _WORD.findall(text.lower())
    return words + [word[:n] + "-" for word in words for n in BEGINNINGS if len(word) >= n]


class ExampleIndex:
    """Block-max inverted index of labelled TF-IDF vectors."""

    def __init__(self, weights: dict[str, float], examples: list[tuple[int, int, dict[str, int]]]):
        """``weights``: inverse document frequencies; ``examples``: id, label and term counts."""
        self.weights = weights
        self.beginnings = {term.rstrip("-")[:BEGINNINGS[0]] for term in weights}
        vectors = [(doc_id, label, self.vector(counts)) for doc_id, label, counts in examples if counts]
        # Examples with the same main term share blocks, which keeps the blocks' limits low.
        vectors.sort(key=lambda x: (max(x[2], key=lambda t: (x[2][t], t)), x[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], float)
        self.blocks = -(-len(vectors) // BLOCK)
        self.postings: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
        gathered: dict[str, dict[int, list[tuple[int, float]]]] = {}
        for i, (_, _, vector) in enumerate(vectors):
            for term, weight in vector.items():
                gathered.setdefault(term, {}).setdefault(i // BLOCK, []).append((i % BLOCK, weight))
        self.most = {}
        for term, blocks in gathered.items():
            self.postings[term] = {b: (np.array([p for p, _ in rows]), np.array([w for _, w in rows])) for b, rows in blocks.items()}
            self.most[term] = np.zeros(self.blocks)
            for b, rows in blocks.items():
                self.most[term][b] = max(w for _, w in rows)

    def counts(self, text: str) -> dict[str, int]:
        """Counts of the known terms of a text."""
        found: Counter[str] = Counter()
        for word in _WORD.findall(text.lower()):
            if word[:BEGINNINGS[0]] in self.beginnings:
                found.update(term for term in terms_of(word) if term in self.weights)
        return found

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        raw = {term: n * self.weights[term] for term, n in counts.items()}
        norm = sum(weight**2 for weight in raw.values()) ** 0.5
        return {term: weight / norm for term, weight in raw.items()}

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS, but: int | None = None) -> list[tuple[float, int, float]]:
        """Cosine, id and label of the ``k`` nearest examples; ties go to smaller ids."""
        query = {term: weight for term, weight in self.vector(counts).items() if term in self.postings} if counts else {}
        if not query:
            return []
        limit = sum(weight * self.most[term] for term, weight in query.items())
        least, top = 1e-9, np.zeros(0)
        cosines, places = [], []
        for block in np.argsort(-limit, kind="stable"):
            if limit[block] < least:
                break
            found = np.zeros(BLOCK)
            for term, weight in query.items():
                if block in self.postings[term]:
                    at, weights = self.postings[term][block]
                    found[at] += weight * weights
            near = np.flatnonzero(found >= least)
            if but is not None:
                near = near[self.ids[block * BLOCK + near] != but]
            cosines.append(found[near])
            places.append(block * BLOCK + near)
            top = np.sort(np.concatenate([top, found[near]]))[-k:]
            if len(top) == k:  # ties with the last neighbour stay in the running
                least = max(least, top[0] - 1e-9)
        if not places:
            return []
        cosine, place = np.round(np.concatenate(cosines), 9), np.concatenate(places)
        order = np.lexsort((self.ids[place], -cosine))[:k]
        return [(float(cosine[i]), int(self.ids[place[i]]), float(self.labels[place[i]])) for i in order]


def vote(neighbours: list[tuple[float, int, float]]) -> float:
    """Share of the similarity that positive neighbours have; 0 without neighbours."""
    total = sum(cosine for cosine, _, _ in neighbours)
    return sum(cosine * label for cosine, _, label in neighbours) / total if total else 0.0


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> tuple[ExampleIndex, np.ndarray]:
    """The index of labelled texts and the calibration of its votes."""
    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(terms_of(text or ""))) for text in texts])

    sample = stored(labelled_texts(docs, labels, "toxic", most), "toxicity-sample")
    rows, positive = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = sample.select("label", F.explode(distinct_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("yes"))
    n, yes, a, b = F.col("n"), F.col("yes"), F.lit(float(positive)), F.lit(float(rows - positive))
    share = lambda found, all_rows: (found + 0.5) / (all_rows + 1)
    one, other = share(yes, a), share(n - yes, b)
    both = share(n, a + b)
    ratio = 2 * (yes * F.log(one / both) + (n - yes) * F.log(other / both) + (a - yes) * F.log((1 - one) / (1 - both)) + (b - n + yes) * F.log((1 - other) / (1 - both)))
    chosen = (counts.withColumn("ratio", ratio).where((F.greatest(one / other, other / one) >= LEAST_LIFT) & (F.col("ratio") >= LEAST_RATIO))
              .orderBy(F.desc("ratio"), "term").limit(TERMS).collect())
    weights = {row.term: float(np.log((1 + rows) / (1 + row.n)) + 1) for row in chosen}
    terms = ExampleIndex(weights, [])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["doc_id", "label"]].assign(counts=[list(terms.counts(text or "").items()) for text in frame["text"]])

    examples = [(row.doc_id, row.label, {c.term: c.n for c in row.counts})
                for row in sample.mapInPandas(count, "doc_id long, label int, counts array<struct<term:string,n:int>>").toLocalIterator()]
    index = docs.sparkSession.sparkContext.broadcast(ExampleIndex(weights, examples))

    def left_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            votes = [vote(index.value.nearest(index.value.counts(text or ""), but=doc_id)) for doc_id, text in zip(frame["doc_id"], frame["text"])]
            yield pd.DataFrame({"bin": bin_of(np.array(votes, float)), "label": frame["label"].to_numpy(float)})

    bins = sample.repartition(16).mapInPandas(left_out, "bin long, label double").groupBy("bin").agg(F.count("*"), F.sum("label")).collect()
    return index, isotonic(map(tuple, bins))


def toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence``, the three nearest examples, of every row of ``docs``."""
    index, calibrated = fit(docs, labels, most)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [index.value.nearest(index.value.counts(text or "")) for text in frame["text"]]
            scores = calibrated[bin_of(np.array([vote(own) for own in found], float))]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores, "evidence": [[(i, c, int(y)) for c, i, y in own[:3]] for own in found]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, evidence array<struct<doc_id:long,similarity:double,label:int>>")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of three quarters of them."""
    held_out = id_remainder("doc_id", 4) == 2
    scored = toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
