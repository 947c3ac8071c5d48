"""Quality scores from document statistics: random Fourier features and ridge regression.

A text becomes a few statistics (length, kinds of characters, repetition), and those become
random cosine features, which approximate a Gaussian kernel.  Tasks add up normal
equations over their rows, one set per fold; solving them without one fold scores that fold's rows
honestly, and isotonic calibration of these scores gives the final ones.

The fit uses at most ``LABELLED_DOCUMENTS`` labelled texts; every text is scored, null ones as
empty.  Without labels every score is 0.5.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.calibration import BINS, bin_of, isotonic
from flockstat.llm.common import id_remainder, labelled_texts, read_table, stored

#: Labelled texts used for the fit, at most; the same ones at every run.
LABELLED_DOCUMENTS = 20_000

FEATURES, WIDTH, RIDGE, FOLDS = 256, 3.0, 1.0, 5

#: Documents scoring less are rejected.
LEAST_SCORE = 0.3

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*<>|{}[]\\^~=_", b"!?", b".,;:", b" \t", b"\n", bytes(range(128, 256))]
_MEMBERS = np.zeros((len(_GROUPS), 256))
for _i, _group in enumerate(_GROUPS):
    _MEMBERS[_i, list(_group)] = 1


def statistics(text: str) -> list[float]:
    """Numbers that tell prose from junk, whatever the language."""
    raw = text.encode("utf-8", "surrogatepass")
    shares = _MEMBERS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    words, lines = raw.split(), raw.split(b"\n")
    n = max(1, len(words))
    return [*np.sqrt(shares), np.log1p(len(words)), np.log1p(len(raw) / n), len(set(words)) / n,
            sum(map(operator.eq, words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(len(words) / len(lines))]


@dataclass
class QualityModel:
    """A fitted classifier; small, so it travels with the tasks."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return kernel_features(rows, self.mean, self.scale) @ self.weights

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        raw = self.raw(np.array([statistics(text) for text in texts]))
        return np.interp(np.clip(raw * BINS - 0.5, 0, BINS - 1), np.arange(BINS), self.calibrated)


def kernel_features(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised rows, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (rows.shape[1], FEATURES))
    turns = random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip((rows - mean) / scale, -5, 5) @ directions + turns)
    return np.hstack([waves, np.ones((len(rows), 1))])


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Fit on up to ``most`` texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) covers."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text or "") for text in texts])

    sample = labelled_texts(docs, labels, "quality", most).select("label", measured("text").alias("x"),
                                                                 F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))
    sample = stored(sample, "quality-sample")
    n = len(statistics(""))
    moments = sample.agg(F.count("*").alias("rows"), *[f(F.col("x")[i]).alias(f"{name}{i}") for i in range(n) for name, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    if not moments.rows:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(FEATURES + 1), np.full(BINS, 0.5))
    mean, scale = (np.array([moments[f"{name}{i}"] for i in range(n)]) for name in "ms")
    scale = np.maximum(scale, 1e-6)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for frame in frames:
            for fold, own in frame.groupby("fold"):
                z = kernel_features(np.array(own["x"].tolist()), mean, scale)
                total[fold] += z.T @ np.hstack([z, own[["label"]].to_numpy(float)])
        yield pd.DataFrame({"total": [total.tobytes()]})

    # The sample is bounded, so a few tasks are enough and each sends one block of sums.
    sums = sum(np.frombuffer(row.total).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
               for row in sample.coalesce(8).mapInPandas(equations, "total binary").toLocalIterator())
    solve = lambda s: np.linalg.solve(s[:, :-1] + RIDGE * np.eye(FEATURES + 1), s[:, -1])
    without = [solve(sums.sum(axis=0) - sums[fold]) for fold in range(FOLDS)]

    def held_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fold, own in frame.groupby("fold"):
                raw = kernel_features(np.array(own["x"].tolist()), mean, scale) @ without[fold]
                yield pd.DataFrame({"bin": bin_of(raw), "label": own["label"].to_numpy(float)})

    bins = sample.mapInPandas(held_out, "bin long, label double").groupBy("bin").agg(F.count("*"), F.sum("label")).collect()
    return QualityModel(mean, scale, solve(sums.sum(axis=0)), isotonic(map(tuple, bins)))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """The calibrated score of each text, 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([text or "" for text in texts]))

    return score(text)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of all documents, learned from the labels of four fifths of them."""
    docs, held_out = read_table(spark, root, "documents"), id_remainder("doc_id", 5) == 0
    model = fit(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
