"""Continuous posting: submitted posts are stamped, stored and published, and may feed the trends.

Everything a micro-batch writes is keyed by its id, and Spark counts a batch as done only after its last step.  A job
that stops between two steps repeats the whole batch, which replaces what it had written: every accepted post is
stored, published and counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flockstat.operators import hashtags as H
from flockstat.plans.posting import post_batch
from flockstat.sources.store import TableStore
from flockstat.sources.topic import MessageSink
from flockstat.streaming.trending import Trends


def start_post_ingest(posts: DataFrame, users: DataFrame, store: TableStore, sink: MessageSink,
                      checkpoint: str, trends: Trends | None = None, report_file: str | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Store and publish each accepted post of ``posts``.

    ``trends`` are kept up to date with the published texts, and ``report_file`` with their latest report.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        published = post_batch(batch, users, store, sink, f"stream-{batch_id:012d}")
        if trends is not None:
            texts = published.select(F.col("created_ts").alias("arrival_ts"), "text")
            trends.update(H.explode_hashtags(texts, keep=["arrival_ts"]), batch_id, report_file)

    return (posts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


PUBLISHED_TRENDS_SQL = """
WITH tags AS (
  SELECT date_trunc('minute', timezone('UTC', posted_at)) AS minute, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM new_posts WHERE username IN (SELECT username FROM users WHERE username IS NOT NULL)
),
sliding AS (SELECT minute + to_minutes(10 - j) AS window_end, tag, count(*) AS n FROM tags CROSS JOIN range(10) AS r(j) GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM sliding QUALIFY rank <= 10"""
