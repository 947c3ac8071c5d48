"""Hashtag trend jobs over the message topic and over stored tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.times import parse_created_at
from flockstat.operators import hashtags as H
from flockstat.operators import slides
from flockstat.operators.graph import following_edges
from flockstat.plans.sqlparts import SLIDING_COUNTS, TOPIC_TAGS, TOPIC_TEXTS, TWEET_TAGS
from flockstat.session import use_utc
from flockstat.sources.tables import scan_table

WINDOW = "10 minutes"
SLIDE = "1 minute"
TOP_K = 10


def _texts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return H.message_texts(scan_table(spark, root, "messages"))


def _topic_tags(spark: SparkSession, root: str) -> DataFrame:
    return H.explode_hashtags(_texts(spark, root), keep=["arrival_ts"])


def _tweet_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags of stored tweets with a readable creation time, on that time."""
    use_utc(spark)
    tweets = scan_table(spark, root, "tweets").select(
        parse_created_at("created_at").alias("created_ts"), "text")
    return H.explode_hashtags(tweets.where(F.col("created_ts").isNotNull()), keep=["created_ts"])


def message_texts(spark: SparkSession, root: str) -> DataFrame:
    """Topic records as timestamped texts."""
    return _texts(spark, root)


def tweet_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Stored tweet texts split into space-separated tokens: tweet_id, pos, token."""
    tweets = scan_table(spark, root, "tweets").select("tweet_id", "text")
    return H.tokenize(tweets, keep=["tweet_id"])


def hashtag_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag occurrence of the topic: offset, pos, arrival_ts, tag."""
    occ = H.tag_occurrences(_texts(spark, root), keep=["offset", "arrival_ts"])
    return occ.select("offset", "pos", "arrival_ts", "tag")


def hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each tag over the whole topic: tag, n."""
    return H.count_hashtags(_topic_tags(spark, root))


def hashtag_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All tags of the topic ranked by total count: tag, n, rank."""
    return H.rank_hashtags(hashtag_totals(spark, root)).select("tag", "n", "rank")


def top_hashtags_overall(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used tags of the topic: rank, tag, n."""
    return H.top_hashtags(hashtag_totals(spark, root), TOP_K)


def sliding_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts over 10-minute windows sliding every minute on arrival time."""
    return H.sliding_hashtag_counts(_topic_tags(spark, root), "arrival_ts", WINDOW, SLIDE)


def sliding_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 tags of every sliding window: window_end, rank, tag, n."""
    counts = sliding_hashtag_counts(spark, root)
    return H.top_hashtags(counts, TOP_K, by=["window_end"])


def tumbling_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tag counts in consecutive 10-minute windows."""
    return H.tumbling_hashtag_counts(_topic_tags(spark, root), "arrival_ts", WINDOW)


def retained_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sliding counts where a seen tag keeps zero rows in later windows."""
    return H.retained_hashtag_counts(sliding_hashtag_counts(spark, root), SLIDE)


def trend_report_text(spark: SparkSession, root: str) -> DataFrame:
    """Each window's top 10 rendered as the plain-text trend report."""
    return H.render_trend_report(sliding_top_hashtags(spark, root))


def latest_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """The report file after the run: the latest window's report."""
    return H.latest_report_file(trend_report_text(spark, root))


def trending_backfill_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Sliding top 10 over stored tweets on their creation times."""
    counts = H.sliding_hashtag_counts(_tweet_tags(spark, root), "created_ts", WINDOW, SLIDE)
    return H.top_hashtags(counts, TOP_K, by=["window_end"])


def daily_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 tags of each UTC day over stored tweets: day, rank, tag, n."""
    tags = _tweet_tags(spark, root).withColumn("day", F.to_date("created_ts"))
    return H.top_hashtags(H.count_hashtags(tags, by=["day"]), TOP_K, by=["day"])


def hashtag_counts_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Each author's tag use over stored tweets: username, tag, n."""
    tweets = scan_table(spark, root, "tweets").where(F.col("username").isNotNull()).select("username", "text")
    return H.count_hashtags(H.explode_hashtags(tweets, keep=["username"]), by=["username"])


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Estimated ten most used tags of the topic, each within 0.001 N."""
    return H.approx_top_hashtags(_texts(spark, root), TOP_K)


def approx_distinct_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tags per UTC day of the topic, within 1% typical error."""
    return H.approx_distinct_per_day(_topic_tags(spark, root), "arrival_ts", rsd=0.01)


# The results of the jobs above stated in SQL (DuckDB), for tests.

MESSAGE_TEXTS_SQL = f"WITH {TOPIC_TEXTS} SELECT * FROM topic_texts"

TWEET_TOKENS_SQL = """
SELECT tweet_id,
       CAST(generate_subscripts(list_filter(string_split(text, ' '), lambda x: x <> ''), 1) AS INTEGER) AS pos,
       unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS token
FROM tweets"""

HASHTAG_OCCURRENCES_SQL = f"""WITH {TOPIC_TAGS}
SELECT "offset", CAST(pos AS INTEGER) AS pos, arrival_ts, tag FROM topic_tags"""

HASHTAG_TOTALS_SQL = f"WITH {TOPIC_TAGS} SELECT tag, count(*) AS n FROM topic_tags GROUP BY tag"

HASHTAG_RANKING_SQL = f"""WITH {TOPIC_TAGS}
SELECT tag, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank
FROM topic_tags GROUP BY tag"""

TOP_HASHTAGS_OVERALL_SQL = f"""WITH {TOPIC_TAGS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag, count(*) AS n
FROM topic_tags GROUP BY tag QUALIFY rank <= 10"""

SLIDING_HASHTAG_COUNTS_SQL = f"WITH {TOPIC_TAGS}{SLIDING_COUNTS} SELECT * FROM sliding"

SLIDING_TOP_HASHTAGS_SQL = f"""WITH {TOPIC_TAGS}{SLIDING_COUNTS}
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM sliding QUALIFY rank <= 10"""

TUMBLING_HASHTAG_COUNTS_SQL = f"""WITH {TOPIC_TAGS}
SELECT time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, arrival_ts, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end,
       tag, count(*) AS n
FROM topic_tags GROUP BY ALL"""

RETAINED_HASHTAG_COUNTS_SQL = f"""WITH {TOPIC_TAGS}{SLIDING_COUNTS},
firsts AS (SELECT tag, min(window_end) AS first_end FROM sliding GROUP BY tag),
grid AS (
  SELECT tag, unnest(generate_series(first_end, (SELECT max(window_end) FROM sliding), INTERVAL 1 MINUTE)) AS window_end
  FROM firsts
)
SELECT g.window_end, g.tag, coalesce(s.n, 0) AS n FROM grid g LEFT JOIN sliding s USING (window_end, tag)"""

_TOP_SLIDING = f"""WITH {TOPIC_TAGS}{SLIDING_COUNTS},
top AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS rank, tag, n
  FROM sliding QUALIFY rank <= 10
),
reports AS (
  SELECT window_end,
         chr(10) || 'Top 10 hashtags:' || chr(10)
           || string_agg('(' || CAST(n AS VARCHAR) || ',' || tag || ')' || chr(10), '' ORDER BY rank) AS report
  FROM top GROUP BY window_end
)"""

TREND_REPORT_TEXT_SQL = _TOP_SLIDING + " SELECT window_end, report FROM reports"

LATEST_TREND_REPORT_SQL = _TOP_SLIDING + """
SELECT window_end, report || chr(10) AS file_text FROM reports ORDER BY window_end DESC LIMIT 1"""

TRENDING_BACKFILL_TWEETS_SQL = f"""WITH {TWEET_TAGS},
sliding AS (
  SELECT date_trunc('minute', created_ts) - to_minutes(j) + INTERVAL 10 MINUTE AS window_end, tag, count(*) AS n
  FROM tweet_tags CROSS JOIN range(10) AS r(j)
  WHERE created_ts IS NOT NULL
  GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM sliding QUALIFY rank <= 10"""

DAILY_TOP_HASHTAGS_SQL = f"""WITH {TWEET_TAGS}
SELECT CAST(created_ts AS DATE) AS day,
       CAST(row_number() OVER (PARTITION BY CAST(created_ts AS DATE) ORDER BY count(*) DESC, tag) AS INTEGER) AS rank,
       tag, count(*) AS n
FROM tweet_tags WHERE created_ts IS NOT NULL
GROUP BY CAST(created_ts AS DATE), tag QUALIFY rank <= 10"""

HASHTAG_COUNTS_BY_AUTHOR_SQL = f"""WITH {TWEET_TAGS}
SELECT username, tag, count(*) AS n FROM tweet_tags WHERE username IS NOT NULL GROUP BY ALL"""


def rising_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Per sliding window, the ten tags that grew most since the previous minute's window."""
    return H.rising_hashtags(sliding_hashtag_counts(spark, root), SLIDE, TOP_K)


RISING_HASHTAGS_SQL = f"""WITH {TOPIC_TAGS}{SLIDING_COUNTS},
d AS (
  SELECT s.window_end, s.tag, s.n, coalesce(p.n, 0) AS prev_n, s.n - coalesce(p.n, 0) AS delta
  FROM sliding s LEFT JOIN sliding p ON p.tag = s.tag AND p.window_end + INTERVAL 1 MINUTE = s.window_end
)
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY delta DESC, n DESC, tag) AS INTEGER) AS rank,
       tag, n, prev_n, delta
FROM d QUALIFY rank <= 10"""


def new_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Tags that appear for the first time in each sliding window, with their first message."""
    return H.new_hashtags(H.explode_hashtags(_texts(spark, root), keep=["arrival_ts", "offset"]), "arrival_ts", WINDOW, SLIDE)


NEW_HASHTAGS_SQL = f"""WITH {TOPIC_TAGS},
firsts AS (
  SELECT tag, arrival_ts, "offset" AS first_offset FROM topic_tags
  QUALIFY row_number() OVER (PARTITION BY tag ORDER BY arrival_ts, "offset") = 1
)
SELECT date_trunc('minute', arrival_ts) - to_minutes(j) AS window_start,
       date_trunc('minute', arrival_ts) - to_minutes(j) + INTERVAL 10 MINUTE AS window_end, tag, first_offset
FROM firsts CROSS JOIN range(10) AS r(j)"""


def padded_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 tags at every slide, short lists filled up by expired tags: window_end, rank, tag, n."""
    return slides.padded_top(H.slice_hashtag_counts(_topic_tags(spark, root), "arrival_ts", SLIDE), WINDOW, SLIDE, TOP_K)


_PADDED = f"""WITH {TOPIC_TAGS}{SLIDING_COUNTS},
ends AS (
  SELECT unnest(generate_series((SELECT min(window_end) FROM sliding), (SELECT max(window_end) FROM sliding), INTERVAL 1 MINUTE)) AS window_end
),
firsts AS (SELECT tag, min(arrival_ts) AS first_ts FROM topic_tags GROUP BY tag),
candidates AS (
  SELECT e.window_end, f.tag, coalesce(s.n, 0) AS n
  FROM ends e JOIN firsts f ON f.first_ts < e.window_end LEFT JOIN sliding s ON s.window_end = e.window_end AND s.tag = f.tag
),
padded AS (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
  FROM candidates QUALIFY rank <= 10
)"""

PADDED_TOP_HASHTAGS_SQL = _PADDED + " SELECT * FROM padded"

SLIDE_REPORT_LOG_SQL = _PADDED + """
SELECT window_end,
       chr(10) || 'Top 10 hashtags:' || chr(10)
         || string_agg('(' || CAST(n AS VARCHAR) || ',' || tag || ')' || chr(10), '' ORDER BY rank) AS report
FROM padded GROUP BY window_end"""


def trending_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period a tag stayed among the ten most used, with its best rank and highest count."""
    return H.trending_periods(sliding_top_hashtags(spark, root), SLIDE)


TRENDING_PERIODS_SQL = f"""WITH {TOPIC_TAGS}{SLIDING_COUNTS},
top AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS rank, tag, n FROM sliding QUALIFY rank <= 10
),
begun AS (
  SELECT *, lag(window_end) OVER (PARTITION BY tag ORDER BY window_end) IS DISTINCT FROM window_end - INTERVAL 1 MINUTE AS begins FROM top
),
runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY tag ORDER BY window_end) AS run FROM begun)
SELECT tag, min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
       CAST(min(rank) AS INTEGER) AS best_rank, max(n) AS peak_n
FROM runs GROUP BY tag, run"""


def related_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags most closely tied to each tag by use in the same stored tweets."""
    return H.related_hashtags(scan_table(spark, root, "tweets"), TOP_K)


RELATED_HASHTAGS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS tweet, text FROM tweets),
tags AS (SELECT DISTINCT tweet, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM numbered),
n AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag, b.tag AS related, count(*) AS together
  FROM tags a JOIN tags b ON a.tweet = b.tweet AND a.tag <> b.tag GROUP BY ALL
),
close AS (
  SELECT p.*, together / (x.n + y.n - together) AS closeness
  FROM pairs p JOIN n x ON x.tag = p.tag JOIN n y ON y.tag = p.related
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY closeness DESC, related) AS INTEGER) AS rank, related, together, closeness
FROM close QUALIFY rank <= 10"""


def hashtag_spread(spark: SparkSession, root: str) -> DataFrame:
    """How many authors of each tag used it after an account they follow."""
    use_utc(spark)
    tweets = scan_table(spark, root, "tweets").select("username", parse_created_at("created_at").alias("created_ts"), "text")
    uses = H.explode_hashtags(tweets.where("username IS NOT NULL AND created_ts IS NOT NULL"), keep=["username", "created_ts"])
    return H.hashtag_spread(uses, following_edges(scan_table(spark, root, "users")))


HASHTAG_SPREAD_SQL = f"""WITH {TWEET_TAGS},
first_uses AS (
  SELECT tag, username, min(created_ts) AS since FROM tweet_tags
  WHERE username IS NOT NULL AND created_ts IS NOT NULL GROUP BY tag, username
),
followed AS (SELECT DISTINCT username, unnest(following) AS followee FROM users),
reached AS (
  SELECT DISTINCT a.tag, a.username FROM first_uses a
  JOIN followed f ON f.username = a.username JOIN first_uses b ON b.tag = a.tag AND b.username = f.followee AND b.since < a.since
)
SELECT tag, count(*) AS authors, count(r.username) AS reached
FROM first_uses u LEFT JOIN reached r USING (tag, username) GROUP BY tag"""
