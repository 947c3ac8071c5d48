"""Shared pieces of the SQL statements (DuckDB dialect) the jobs are tested against."""

# Topic records as texts, with times as naive UTC.
TOPIC_TEXTS = """
topic_texts AS (
  SELECT "offset", timezone('UTC', "timestamp") AS arrival_ts, decode(value) AS text
  FROM messages
)"""

# Hashtag occurrences of the topic with their token positions.
TOPIC_TAGS = TOPIC_TEXTS + """,
topic_tokens AS (
  SELECT "offset", arrival_ts,
         unnest(list_filter(string_split(text, ' '), lambda x: x <> '')) AS token,
         generate_subscripts(list_filter(string_split(text, ' '), lambda x: x <> ''), 1) AS pos
  FROM topic_texts
),
topic_tags AS (
  SELECT "offset", arrival_ts, pos, token AS tag FROM topic_tokens WHERE starts_with(token, '#')
)"""

# created_at text read as a naive UTC timestamp, null when unreadable.
CREATED_TS = r"""CASE
  WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:?[0-9]{2} [0-9]{4}')
    THEN timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))
  WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
    THEN timezone('UTC', try_cast(created_at AS TIMESTAMPTZ))
END"""

# Hashtag occurrences of stored tweets on their readable creation time.
TWEET_TAGS = f"""
tweet_times AS (
  SELECT tweet_id, username, text, {CREATED_TS} AS created_ts FROM tweets
),
tweet_tags AS (
  SELECT tweet_id, username, created_ts,
         unnest(list_filter(string_split(text, ' '), lambda x: x <> '' AND starts_with(x, '#'))) AS tag
  FROM tweet_times
)"""

# Sliding 10-minute windows every minute over topic tag occurrences.
SLIDING_COUNTS = """,
sliding AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(j) AS window_start,
         date_trunc('minute', arrival_ts) - to_minutes(j) + INTERVAL 10 MINUTE AS window_end,
         tag, count(*) AS n
  FROM topic_tags CROSS JOIN range(10) AS r(j)
  GROUP BY ALL
)"""
