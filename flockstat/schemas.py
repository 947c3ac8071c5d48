"""Schemas of the stored tables and of the inputs the jobs accept."""

from pyspark.sql import types as T

HANDLES = T.ArrayType(T.StringType())

USERS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("following", HANDLES),
    T.StructField("followers", HANDLES),
    T.StructField("password", T.StringType()),
    T.StructField("date", T.StringType()),
])

TWEETS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

STORED_TWEETS = T.StructType(TWEETS.fields + [T.StructField("created_ts", T.TimestampType())])

LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

FOLLOW_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("issued_at", T.TimestampType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
])

PAGE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("viewer", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

NEW_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

TABLES = {
    "users": USERS,
    "tweets": TWEETS,
    "tweet_lines": LINES,
    "user_lines": LINES,
    "messages": MESSAGES,
    "follow_log": FOLLOW_LOG,
    "login_attempts": LOGIN_ATTEMPTS,
    "page_requests": PAGE_REQUESTS,
    "new_posts": NEW_POSTS,
}
