"""Approximate hashtag jobs checked against exact counts and their stated bounds."""

import os

import pytest
from pyspark.sql import functions as F

from flockstat.operators import hashtags as H
from flockstat.plans import trends


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_within_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    exact = {r.tag: r.n for r in trends.hashtag_totals(spark, root).collect()}
    total = sum(exact.values())
    got = trends.approx_top_hashtags(spark, root).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[min(9, len(counts) - 1)]
    returned = {r.tag for r in got}
    for r in got:
        assert abs(r.n_est - exact[r.tag]) <= 0.001 * total
        assert exact[r.tag] >= c10 - 0.002 * total
    for tag, c in exact.items():
        if c > c10 + 0.002 * total:
            assert tag in returned


def test_top_bound_with_fewer_tracked_tags_than_tags(spark):
    words = [("#hot " * 50 + " ".join(f"#t{i}" for i in range(j, j + 40)),) for j in range(400)]
    texts = spark.createDataFrame(words, "text string").repartition(16)
    exact = {r.tag: r.n for r in H.count_hashtags(H.explode_hashtags(texts)).collect()}
    total = sum(exact.values())
    got = H.approx_top_hashtags(texts, k=5, tracked=100).collect()
    assert got[0].tag == "#hot"
    for r in got:
        assert abs(exact[r.tag] - r.n_est) <= 3.5 * total / 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    occ = trends.hashtag_occurrences(spark, root)
    exact = {r.day: r.n for r in occ.groupBy(F.to_date("arrival_ts").alias("day"))
             .agg(F.countDistinct("tag").alias("n")).collect()}
    got = {r.day: r.distinct_est for r in trends.approx_distinct_hashtags(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_password_digests_laws(spark, data_dir):
    from flockstat.functions.digest import verify_digest
    from flockstat.plans import accounts
    from flockstat.sources.tables import scan_table

    root = os.path.join(data_dir, "odd")
    users = scan_table(spark, root, "users")
    digests = accounts.password_digests(spark, root, seed=3)
    assert digests.count() == users.where(F.col("password").isNotNull()).count()
    with_pw = users.where(F.col("password").isNotNull()).select("username", "password")
    assert digests.where(F.length("digest") != 42).count() == 0
    # Every stored password verifies against some digest of its handle.
    joined = with_pw.join(digests, with_pw["username"].eqNullSafe(digests["username"]))
    ok = joined.groupBy(with_pw["username"], "password").agg(F.max(verify_digest("password", "digest")).alias("ok"))
    assert ok.where(~F.col("ok")).count() == 0
