"""Shape of the physical plans: pruned scans, group limits, no Python or Cartesian steps."""

import pytest

from flockstat.plans import  trends, tweets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(trends, "sliding_top_hashtags"), (tweets, "latest_tweets_per_author"),
                                         (trends, "daily_top_hashtags")])
def test_grouped_top_k_is_limited_before_the_shuffle(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_topic_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(trends.hashtag_totals(spark, sf0001))
    assert "ReadSchema: struct<value:binary>" in plan, plan


def test_overall_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(trends.top_hashtags_overall(spark, sf0001))


def test_sliding_windows_count_before_spreading(spark, sf0001):
    plan = _plan(trends.sliding_hashtag_counts(spark, sf0001))
    assert "Expand" not in plan
    generate_at = plan.index("Generate explode(sequence")
    assert plan.count("HashAggregate") >= 4 and "partial_count" in plan[generate_at:], plan
