"""Laws the trend and token jobs must keep, on the tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from flockstat.plans import trends


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _total(df, col="n"):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_sliding_counts_sum_to_ten_times_occurrences(spark, odd):
    occurrences = trends.hashtag_occurrences(spark, odd).count()
    assert _total(trends.sliding_hashtag_counts(spark, odd)) == 10 * occurrences
    assert _total(trends.tumbling_hashtag_counts(spark, odd)) == occurrences
    assert _total(trends.hashtag_totals(spark, odd)) == occurrences


def test_retained_counts_without_zeros_are_the_sliding_counts(spark, odd):
    retained = trends.retained_hashtag_counts(spark, odd).where(F.col("n") > 0)
    sliding = trends.sliding_hashtag_counts(spark, odd).select("window_end", "tag", "n")
    assert retained.exceptAll(sliding).count() == 0 and sliding.exceptAll(retained).count() == 0


def test_tokens_rejoin_to_collapsed_text(spark, odd):
    from flockstat.sources.tables import scan_table

    joined = (trends.tweet_tokens(spark, odd).groupBy("tweet_id")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))),
                                            lambda s: s["token"]), " ").alias("joined")))
    texts = scan_table(spark, odd, "tweets").select(
        "tweet_id", F.trim(F.regexp_replace("text", " +", " "), F.lit(" ")).alias("collapsed"))
    mismatched = joined.join(texts, "tweet_id").where(F.col("joined") != F.col("collapsed"))
    assert mismatched.count() == 0


def test_ranking_positions_have_no_gaps(spark, odd):
    ranks = [r.rank for r in trends.hashtag_ranking(spark, odd).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
