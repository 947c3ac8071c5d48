"""Numbering with a group that holds a third of all rows, against a plain Python sort."""

import random

from pyspark.sql import functions as F

from flockstat.operators import ordering


def _rows():
    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 50), i) for i in range(1000)]
    rows += [(f"g{rng.randint(0, 199)}", rng.randint(0, 50), 1000 + i) for i in range(2000)]
    rows.append((None, 3, 5000))
    return rows


def _expected(rows):
    out = {}
    groups = {}
    for g, v, i in rows:
        groups.setdefault(g, []).append((v, i))
    for g, items in groups.items():
        for pos, (v, i) in enumerate(sorted(items, key=lambda t: (-t[0], -t[1])), start=1):
            out[i] = pos
    return out


def test_hot_group_positions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id long")
    got = ordering.number_rows(df, [F.desc("v"), F.desc("id")], by=["g"], partitions=8)
    assert {r.id: r.pos for r in got.collect()} == _expected(rows)
    coarse = df.withColumn("tens", F.floor(F.col("v") / 10))
    got = ordering.number_in_buckets(coarse, [F.desc("v"), F.desc("id")], "tens", by=["g"])
    assert got.columns == ["g", "v", "id", "pos"]
    assert {r.id: r.pos for r in got.collect()} == _expected(rows)


def test_whole_table_positions(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v int, id long")
    want = {i: p for p, (_, _, i) in enumerate(sorted(rows, key=lambda t: (-t[1], -t[2])), start=1)}
    spread = ordering.number_rows(df, [F.desc("v"), F.desc("id")], partitions=8)
    assert {r.id: r.pos for r in spread.collect()} == want
    bucketed = ordering.number_in_buckets(df.withColumn("b", F.col("v")), [F.desc("v"), F.desc("id")], "b")
    assert {r.id: r.pos for r in bucketed.collect()} == want


def test_numbering_shuffles_the_rows_once(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id"), (F.col("id") / 10).cast("int").alias("tens"))
    numbered = ordering.number_in_buckets(rows.hint("merge"), [F.desc("id")], "tens", by=["g"])
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(__group") + plan.count("BroadcastExchange") == 2  # the rows, and the sizes they meet
