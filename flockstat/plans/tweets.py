"""Jobs over stored tweets: time parsing and display, audits, orderings, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.times import display_time, parse_created_at
from flockstat.operators import posting as P
from flockstat.operators import timelines as TL
from flockstat.plans.sqlparts import CREATED_TS
from flockstat.session import use_utc
from flockstat.sources.tables import scan_table


def _tweets(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, root, "tweets")


def created_at_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every tweet's created_at text parsed into a timestamp, null when unreadable."""
    return _tweets(spark, root).select("tweet_id", "created_at", parse_created_at("created_at").alias("created_ts"))


def display_times(spark: SparkSession, root: str) -> DataFrame:
    """Each tweet's creation time as the timeline shows it, or Invalid Date."""
    return _tweets(spark, root).select("tweet_id", display_time(parse_created_at("created_at")).alias("display_time"))


def unparsable_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Tweets whose creation time text cannot be read: tweet_id, created_at."""
    return (_tweets(spark, root).where(parse_created_at("created_at").isNull())
            .select("tweet_id", "created_at"))


def overlong_stored_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Stored tweets that are empty or longer than 140 UTF-16 units."""
    return P.overlong_or_empty(_tweets(spark, root), 140)


def orphan_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Stored tweets whose author has no account: tweet_id, username, reason."""
    return P.without_account(_tweets(spark, root), scan_table(spark, root, "users"), "tweet_id")


def tweets_by_authors(spark: SparkSession, root: str) -> DataFrame:
    """All stored tweets by the authors named in profile requests."""
    requests = scan_table(spark, root, "page_requests").where(F.col("kind") == "profile")
    return TL.tweets_by_authors(_tweets(spark, root), requests.select(F.col("target").alias("username")))


def newest_first_tweets(spark: SparkSession, root: str) -> DataFrame:
    """All stored tweets numbered newest first by parsed creation time."""
    tweets = _tweets(spark, root).select("tweet_id", "username", "created_at",
                                         parse_created_at("created_at").alias("created_ts"))
    ordered = TL.number_tweets(tweets, "time")
    return ordered.select("pos", "tweet_id", "username", "created_at", "created_ts")


def lexical_order_tweets(spark: SparkSession, root: str) -> DataFrame:
    """All stored tweets numbered by created_at text, descending (weekday names decide first)."""
    tweets = _tweets(spark, root).select("tweet_id", "username", "created_at")
    return TL.number_tweets(tweets, "lexical").select("pos", "tweet_id", "username", "created_at")


def latest_tweets_per_author(spark: SparkSession, root: str) -> DataFrame:
    """Each author's 10 newest stored tweets: username, pos, tweet_id, text, created_at."""
    tweets = _tweets(spark, root).where(F.col("username").isNotNull())
    latest = TL.recent_tweets(tweets, 10)
    return latest.select("username", "pos", "tweet_id", "text", "created_at")


CREATED_AT_PARSING_SQL = f"SELECT tweet_id, created_at, {CREATED_TS} AS created_ts FROM tweets"

DISPLAY_TIMES_SQL = f"""
SELECT tweet_id, coalesce(strftime({CREATED_TS}, '%a %b %d %Y %H:%M:%S GMT+0000 (UTC)'), 'Invalid Date') AS display_time
FROM tweets"""

UNPARSABLE_CREATED_AT_SQL = f"SELECT tweet_id, created_at FROM tweets WHERE ({CREATED_TS}) IS NULL"

OVERLONG_STORED_TWEETS_SQL = r"""
WITH m AS (
  SELECT tweet_id,
         CAST(coalesce(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) AS INTEGER) AS units
  FROM tweets
)
SELECT tweet_id, units, CASE WHEN units = 0 THEN 'empty' ELSE 'too long' END AS problem
FROM m WHERE units = 0 OR units > 140"""

ORPHAN_TWEETS_SQL = """
SELECT tweet_id, username, CASE WHEN username IS NULL THEN 'null author' ELSE 'unknown author' END AS reason
FROM tweets t WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.username = t.username)"""

TWEETS_BY_AUTHORS_SQL = """
SELECT * FROM tweets WHERE username IN (SELECT target FROM page_requests WHERE kind = 'profile' AND target IS NOT NULL)"""

NEWEST_FIRST_TWEETS_SQL = f"""
WITH t AS (SELECT tweet_id, username, created_at, {CREATED_TS} AS created_ts FROM tweets)
SELECT row_number() OVER (ORDER BY created_ts DESC NULLS LAST, tweet_id DESC) AS pos,
       tweet_id, username, created_at, created_ts
FROM t"""

LEXICAL_ORDER_TWEETS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, tweet_id DESC) AS pos, tweet_id, username, created_at
FROM tweets"""

LATEST_TWEETS_PER_AUTHOR_SQL = f"""
WITH t AS (SELECT *, {CREATED_TS} AS created_ts FROM tweets WHERE username IS NOT NULL)
SELECT username,
       CAST(row_number() OVER (PARTITION BY username ORDER BY created_ts DESC NULLS LAST, tweet_id DESC) AS INTEGER) AS pos,
       tweet_id, text, created_at
FROM t QUALIFY pos <= 10"""
