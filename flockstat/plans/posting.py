"""Posting jobs: length checks, stamping, rejected posts and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.functions.times import format_created_at
from flockstat.operators import posting as P
from flockstat.session import new_workspace, use_utc
from flockstat.sources.tables import scan_table
from flockstat.sources.topic import MessageSink


def _posts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, root, "new_posts")


def post_length_check(spark: SparkSession, root: str) -> DataFrame:
    """Flag new posts that are empty or over 140 UTF-16 units: post_id, chars_left, is_valid."""
    return P.check_post_length(_posts(spark, root), 140)


def created_at_rendering(spark: SparkSession, root: str) -> DataFrame:
    """Post times in the stored created_at text form."""
    posts = _posts(spark, root)
    return posts.select("post_id", format_created_at(F.date_trunc("second", "posted_at")).alias("created_at"))


def stamp_posts(spark: SparkSession, root: str) -> DataFrame:
    """New posts by known handles with the author's name and creation-time text."""
    return P.stamp_posts(_posts(spark, root), scan_table(spark, root, "users"))


def rejected_posts(spark: SparkSession, root: str) -> DataFrame:
    """New posts that posting rejects for a null or unknown author."""
    return P.without_account(_posts(spark, root), scan_table(spark, root, "users"), "post_id")


POST_LENGTH_CHECK_SQL = r"""
WITH m AS (
  SELECT post_id,
         coalesce(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')), 0) AS units
  FROM new_posts
)
SELECT post_id, CAST(140 - units AS INTEGER) AS chars_left, units BETWEEN 1 AND 140 AS is_valid FROM m"""

CREATED_AT_RENDERING_SQL = """
SELECT post_id, strftime(timezone('UTC', posted_at), '%a %b %d %H:%M:%S +00:00 %Y') AS created_at FROM new_posts"""

STAMP_POSTS_SQL = """
WITH names AS (SELECT username, min(name) AS name FROM users WHERE username IS NOT NULL GROUP BY username)
SELECT p.post_id AS tweet_id, p.username, n.name, p.text,
       strftime(date_trunc('second', timezone('UTC', p.posted_at)), '%a %b %d %H:%M:%S +00:00 %Y') AS created_at,
       date_trunc('second', timezone('UTC', p.posted_at)) AS created_ts
FROM new_posts p JOIN names n ON p.username = n.username"""

REJECTED_POSTS_SQL = """
SELECT post_id, username, CASE WHEN username IS NULL THEN 'null author' ELSE 'unknown author' END AS reason
FROM new_posts p WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.username = p.username)"""


def post_batch(posts: DataFrame, users: DataFrame, store, sink, batch_key: str) -> DataFrame:
    """Post a batch: stamp, append to the stored tweets, publish each stored text.

    Posts without a known author are neither stored nor published.  The
    appended rows land in their own segment of the tweets table keyed by
    ``batch_key`` and the records in the sink under the same key, so running
    a batch again replaces its own output instead of adding to it.  Returns
    the appended rows.
    """
    from flockstat import schemas

    stamped = P.stamp_posts(posts, users).select(*schemas.STORED_TWEETS.fieldNames())
    segment = f"post-{batch_key}"
    store.append("tweets", stamped, segment)
    appended = store.read_segment("tweets", segment, schemas.STORED_TWEETS)
    sink.write(P.topic_records(appended), batch_key)
    return appended


def publish_records(posts: DataFrame, users: DataFrame, sink, batch_key: str) -> DataFrame:
    """Topic records of the posts that stamping keeps, written to ``sink``; returns them."""
    records = P.topic_records(P.stamp_posts(posts, users))
    sink.write(records, batch_key)
    return records


def publish_post_messages(spark: SparkSession, root: str, sink: MessageSink | None = None) -> DataFrame:
    """Topic records for the posts posting keeps, written to the message sink and read back."""
    use_utc(spark)
    sink = sink or MessageSink(f"{new_workspace(spark, 'publish')}/topic")
    publish_records(_posts(spark, root), scan_table(spark, root, "users"), sink, "batch-0")
    return sink.read(spark).select("topic", "partition", "key", "value")


PUBLISH_POST_MESSAGES_SQL = """
SELECT 'tweets' AS topic, CAST(0 AS INTEGER) AS partition, CAST(NULL AS BLOB) AS key, encode(p.text) AS value
FROM new_posts p WHERE p.username IN (SELECT username FROM users WHERE username IS NOT NULL)"""
