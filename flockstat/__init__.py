"""flockstat: microblog analytics on Spark DataFrames.

Accounts with a follow graph, stored tweets, bulk JSON-lines loads, a message
topic of tweet texts and command logs are all handled as Spark tables.  Each
request-style operation of a social feed (a timeline, a profile page, a follow
command, a login) is expressed as a set-oriented job: a table of requests goes
in, a DataFrame comes out, and one request is simply the one-row case.

Layout:

* ``functions``  -- Column expressions (tokens, hashtags, time formats, digests).
* ``operators``  -- DataFrame-to-DataFrame building blocks (hashtag counts,
  sliding windows, follow graph reads and updates, timelines, accounts).
* ``sources``    -- table scans, JSON-lines parsing, the table store and sinks.
* ``plans``      -- the runnable jobs: each takes ``(spark, root)`` where
  ``root`` is a folder holding the input tables as ``<name>.parquet``.
* ``streaming``  -- Structured Streaming jobs over the message topic, posts and
  follow commands.
"""

__version__ = "0.1.0"
