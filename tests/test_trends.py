"""Trend jobs against the SQL statement of their results, on the sf0.01 and odd tables."""

import pytest

from flockstat.plans import trends
from tests.sqlcheck import assert_same_rows

CASES = [
    ("message_texts", trends.MESSAGE_TEXTS_SQL),
    ("tweet_tokens", trends.TWEET_TOKENS_SQL),
    ("hashtag_occurrences", trends.HASHTAG_OCCURRENCES_SQL),
    ("hashtag_totals", trends.HASHTAG_TOTALS_SQL),
    ("hashtag_ranking", trends.HASHTAG_RANKING_SQL),
    ("top_hashtags_overall", trends.TOP_HASHTAGS_OVERALL_SQL),
    ("sliding_hashtag_counts", trends.SLIDING_HASHTAG_COUNTS_SQL),
    ("sliding_top_hashtags", trends.SLIDING_TOP_HASHTAGS_SQL),
    ("tumbling_hashtag_counts", trends.TUMBLING_HASHTAG_COUNTS_SQL),
    ("retained_hashtag_counts", trends.RETAINED_HASHTAG_COUNTS_SQL),
    ("trend_report_text", trends.TREND_REPORT_TEXT_SQL),
    ("latest_trend_report", trends.LATEST_TREND_REPORT_SQL),
    ("trending_backfill_tweets", trends.TRENDING_BACKFILL_TWEETS_SQL),
    ("daily_top_hashtags", trends.DAILY_TOP_HASHTAGS_SQL),
    ("hashtag_counts_by_author", trends.HASHTAG_COUNTS_BY_AUTHOR_SQL),
    ("rising_hashtags", trends.RISING_HASHTAGS_SQL),
    ("new_hashtags", trends.NEW_HASHTAGS_SQL),
    ("padded_top_hashtags", trends.PADDED_TOP_HASHTAGS_SQL),
    ("trending_periods", trends.TRENDING_PERIODS_SQL),
    ("related_hashtags", trends.RELATED_HASHTAGS_SQL),
    ("hashtag_spread", trends.HASHTAG_SPREAD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(trends, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, data_dir, name, sql):
    """The same comparison on the small tables with nulls, repeats and repeated keys."""
    import os

    root = os.path.join(data_dir, "odd")
    assert_same_rows(getattr(trends, name)(spark, root), root, sql)
