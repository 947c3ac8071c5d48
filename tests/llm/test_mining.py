"""Collocations, hard negatives and sharding against brute force on small rows; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flockstat.llm import collocations, hard_negatives, sharding

DOCS = "doc_id long, text string, lang string, shard string, n string"


def plain_collocations(docs, support, most):
    """The rules of the miner, phrase by phrase."""
    counts, totals, rows = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= support}
        absorbed = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * own[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("support, most", [(4, 1000), (30, 5)])
def test_collocations_match_a_plain_count(spark, support, most):
    rng = random.Random(1)
    vocabulary = ["new", "york", "stock", "Exchange", "é", "ÉÉ", "\x1c", "a\x00b", "\U0001F600", "zz"]
    docs = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    docs += [("en", None), (None, ""), ("en", " ,. "), ("fr", "lone"), ("en", "new york stock exchange " * 3000)]
    frame = spark.createDataFrame([(1, text, lang, "x", "y") for lang, text in docs], DOCS).repartition(13)
    got = sorted(map(tuple, collocations.top_collocations(frame, most, support).collect()))
    assert got == plain_collocations(docs, support, most) and got


def test_saturated_bitmaps_lose_no_phrase(spark, monkeypatch):
    docs = [("en", f"word{i} and word{i + 1} again") for i in range(100)] * 3
    frame = spark.createDataFrame([(1, text, lang, "x", "y") for lang, text in docs], DOCS)
    monkeypatch.setattr(collocations.bitmap_of, "__defaults__", (1 << 15,))
    assert sorted(map(tuple, collocations.top_collocations(frame, 2000, 3).collect())) == plain_collocations(docs, 3, 2000)
    assert collocations.top_collocations(frame.limit(0)).count() == 0


def plain_negatives(rows, anchor_step, positives=5, negatives=10):
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % anchor_step == 0:
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own == label) for i, own, other in usable if i != anchor)
            for score, positive, _ in [row for row in scored if row[2]][:positives]:
                fits = [row for row in scored if not row[2] and 30 * -score <= 100 * -row[0] <= 90 * -score][:negatives]
                out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale, block", [(1.0, 8192), (1.0, 7), (3e3, 8192), (1e6, 8192)])
def test_hard_negatives_match_all_pairs(spark, scale, block):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 9))
    rows = [(i, int(i % 4) if i % 5 else 1, (scale * (centres[i % 4] + rng.normal(size=9))).astype("f4").tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[8][2]) for i in range(60)]  # ties
    rows += [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] * 9), (503, 2, [float("nan")] * 9), (504, 2, [float("inf")] * 9), (510, 1, []), (520, 2, [1.0])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<float>, rank string").repartition(5)
    got = hard_negatives.hard_negatives(frame, frame.vec_id % 10 == 0, block_anchors=block)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 10)
    assert hard_negatives.hard_negatives(frame.limit(0), frame.vec_id % 10 == 0).count() == 0


def test_segment_bounds_hold_every_score():
    rng = np.random.default_rng(3)
    a, b = (np.floor(rng.normal(size=(50, 13)) * 100) for _ in range(2))
    for segments in (1, 4, 13, 20):
        (m, d), (n, e) = hard_negatives.summary(a, segments), hard_negatives.summary(b, segments)
        assert (np.abs(a @ b.T - m @ n.T) <= d @ e.T + 1e-6).all()


@pytest.mark.parametrize("hot", [0, 1000, 4000])
def test_shards_are_even_and_keep_groups(spark, hot, monkeypatch):
    monkeypatch.setattr(sharding, "LONGEST", 100)
    rng = random.Random(4)
    rows = [(i, i, rng.randint(1, 4000)) for i in range(3000)] + [(10_000 + i, 10_000 + i // 3, 500) for i in range(900)] + [(20_000 + i, 20_000, 1500) for i in range(hot)]
    items = spark.createDataFrame([(*row, "x") for row in rows], "key long, group long, size long, wish string")
    placed = sharding.balanced_shards(items, 8).toPandas()
    assert sorted(placed.key) == [row[0] for row in rows] and set(placed.columns) == {"key", "group", "size", "wish", "shard"}
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 2 * 4000  # a document at either end
    spread = placed[placed.key >= 10_000].groupby("group").shard.nunique()
    assert (spread.drop(20_000, errors="ignore") > 1).mean() <= 0.02
    if hot:
        assert spread[20_000] <= -(-8 * 1500 * hot // sizes.sum()) + 1
    assert sharding.balanced_shards(items.limit(0), 8).count() == 0


def test_only_linked_documents_stay_even(spark):
    items = spark.createDataFrame([(i, i // 2, 100 + i % 7) for i in range(6000)], "key long, group long, size long")
    placed = sharding.balanced_shards(items, 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() <= 1.02 * sizes.mean() and (placed.groupby("group").shard.nunique() > 1).mean() < 0.1
