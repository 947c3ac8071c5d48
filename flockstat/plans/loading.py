"""Bulk-load jobs: account and tweet JSON-lines files into stored tables.

Loads quarantine malformed lines (with line id and text), report handles
already taken, and replace the stored table with a new version.  Loading
publishes nothing to the message topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat import schemas
from flockstat.operators import accounts as A
from flockstat.operators import loading as L
from flockstat.plans.sqlparts import CREATED_TS
from flockstat.session import new_workspace, use_utc
from flockstat.sources.store import TableStore
from flockstat.sources.tables import scan_table


def _now(now: dt.datetime | None) -> dt.datetime:
    return (now or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store or TableStore(spark, new_workspace(spark, label))


def malformed_user_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the account file that cannot be loaded: line_id, line."""
    return L.malformed(L.parsed_user_lines(scan_table(spark, root, "user_lines")))


def malformed_tweet_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the tweet file that cannot be loaded: line_id, line."""
    return L.malformed(L.parsed_tweet_lines(scan_table(spark, root, "tweet_lines")))


def account_default_fields(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Default password and sign-up date text of each valid account line."""
    use_utc(spark)
    accounts = L.valid_accounts(L.parsed_user_lines(scan_table(spark, root, "user_lines")))
    return A.account_defaults(accounts, _now(now)).select("line_id", "username", "password", "date")


def _load_users(spark: SparkSession, lines: DataFrame, store: TableStore, now: dt.datetime) -> dict:
    parsed = L.parsed_user_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, taken = L.register_fresh(L.valid_accounts(parsed), now)
        quarantine = store.write_side_table("user_lines_malformed", L.malformed(parsed))
        rejected = store.write_side_table("user_lines_taken", taken)
        users = store.replace("users", kept.select(*schemas.USERS.fieldNames()))
    finally:
        parsed.unpersist()
    return {"users": users, "malformed": spark.read.parquet(quarantine), "taken": spark.read.parquet(rejected)}


def _load_tweets(spark: SparkSession, lines: DataFrame, store: TableStore) -> dict:
    parsed = L.parsed_tweet_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = store.write_side_table("tweet_lines_malformed", L.malformed(parsed))
        tweets = store.replace("tweets", L.tweets_from_lines(parsed))
    finally:
        parsed.unpersist()
    return {"tweets": tweets, "malformed": spark.read.parquet(quarantine)}


def load_user_file(spark: SparkSession, root: str, store: TableStore | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Load the account file into a fresh users table; returns the stored rows."""
    use_utc(spark)
    out = _load_users(spark, scan_table(spark, root, "user_lines"), _store(spark, store, "load-users"), _now(now))
    return out["users"]


def load_tweet_file(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Load the tweet file into a fresh tweets table; returns the stored rows."""
    use_utc(spark)
    return _load_tweets(spark, scan_table(spark, root, "tweet_lines"), _store(spark, store, "load-tweets"))["tweets"]


def reload_social_tables(spark: SparkSession, root: str, store: TableStore | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """Replace both stored tables from the two bulk files; one row of counts per table."""
    use_utc(spark)
    store = _store(spark, store, "reload")
    users = _load_users(spark, scan_table(spark, root, "user_lines"), store, _now(now))
    tweets = _load_tweets(spark, scan_table(spark, root, "tweet_lines"), store)

    def row(name: str, written: DataFrame, taken: DataFrame | None, bad: DataFrame) -> DataFrame:
        taken_n = taken.select(F.count(F.lit(1))).scalar() if taken is not None else F.lit(0).cast("long")
        return spark.range(1).select(
            F.lit(name).alias("table_name"), written.select(F.count(F.lit(1))).scalar().alias("written"),
            taken_n.alias("taken"), bad.select(F.count(F.lit(1))).scalar().alias("malformed"))

    return row("users", users["users"], users["taken"], users["malformed"]).unionByName(
        row("tweets", tweets["tweets"], None, tweets["malformed"]))


def account_registration(spark: SparkSession, root: str, store: TableStore | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """Register the file's valid account lines against the stored users table.

    Each line is marked added or username-taken; a new users snapshot (old rows
    plus the added accounts with default fields) is written to the store.
    """
    use_utc(spark)
    users = scan_table(spark, root, "users")
    accounts = L.valid_accounts(L.parsed_user_lines(scan_table(spark, root, "user_lines")))
    marked = A.registration_status(accounts, users)
    added = A.account_defaults(marked.where(F.col("status") == A.ADDED), _now(now))
    snapshot = users.unionByName(added.select(*schemas.USERS.fieldNames()))
    store = _store(spark, store, "registration")
    store.write_side_table("registrations", marked.select("line_id", "username", "status"))
    store.replace("users", snapshot)
    return store.read("registrations")


_LINE_CHECK = """
WITH l AS (SELECT line_id, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM {table}),
p AS (SELECT *, s <> '' AS nonblank, s <> '' AND json_valid(s) AS parses FROM l),
j AS (SELECT *, CASE WHEN parses THEN json(s) END AS j FROM p),
c AS (
  SELECT *, parses AND json_type(j) = 'OBJECT' AND {checks} AS valid FROM j
)"""


def _string_field(name: str) -> str:
    return f"coalesce(json_type(j, '$.{name}') IN ('VARCHAR', 'NULL'), true)"


def _strings_field(name: str) -> str:
    return (f"coalesce(json_type(j, '$.{name}') = 'NULL' OR (json_type(j, '$.{name}') = 'ARRAY' AND "
            f"NOT list_contains(list_transform(json_extract(j, '$.{name}[*]'), "
            f"lambda x: json_type(x) = 'VARCHAR'), false)), true)")


_USER_CHECKS = " AND ".join([_string_field("username"), _string_field("name"),
                             _strings_field("followers"), _strings_field("following")])
_TWEET_CHECKS = " AND ".join([_string_field("created_at"), _string_field("text"), _string_field("username")])

_USER_LINES = _LINE_CHECK.format(table="user_lines", checks=_USER_CHECKS)
_TWEET_LINES = _LINE_CHECK.format(table="tweet_lines", checks=_TWEET_CHECKS)

MALFORMED_USER_LINES_SQL = _USER_LINES + " SELECT line_id, line FROM c WHERE nonblank AND NOT valid"

MALFORMED_TWEET_LINES_SQL = _TWEET_LINES + " SELECT line_id, line FROM c WHERE nonblank AND NOT valid"

ACCOUNT_REGISTRATION_SQL = _USER_LINES + """,
v AS (SELECT line_id, json_extract_string(j, '$.username') AS username FROM c WHERE valid),
f AS (SELECT username, min(line_id) AS first_line FROM v GROUP BY username)
SELECT v.line_id, v.username,
       CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.username IS NOT DISTINCT FROM v.username) THEN 'username-taken'
            WHEN v.line_id = f.first_line THEN 'added' ELSE 'username-taken' END AS status
FROM v JOIN f ON f.username IS NOT DISTINCT FROM v.username"""

LOAD_TWEET_FILE_SQL = _TWEET_LINES + """,
v AS (
  SELECT line_id, json_extract_string(j, '$.username') AS username, json_extract_string(j, '$.text') AS text,
         json_extract_string(j, '$.created_at') AS created_at
  FROM c WHERE valid
)
SELECT line_id AS tweet_id, username, CAST(NULL AS VARCHAR) AS name, text, created_at,
       """ + CREATED_TS + """ AS created_ts
FROM v"""


def _checked_lines(prefix: str, table: str, checks: str) -> str:
    return f"""
{prefix}_l AS (SELECT line_id, line, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM {table}),
{prefix}_p AS (SELECT *, s <> '' AS nonblank, s <> '' AND json_valid(s) AS parses FROM {prefix}_l),
{prefix}_j AS (SELECT *, CASE WHEN parses THEN json(s) END AS j FROM {prefix}_p),
{prefix}_c AS (SELECT *, parses AND json_type(j) = 'OBJECT' AND {checks} AS valid FROM {prefix}_j)"""


RELOAD_SOCIAL_TABLES_SQL = "WITH " + _checked_lines("u", "user_lines", _USER_CHECKS) + "," + _checked_lines(
    "t", "tweet_lines", _TWEET_CHECKS) + """,
u_valid AS (SELECT line_id, json_extract_string(j, '$.username') AS username FROM u_c WHERE valid),
u_kept AS (SELECT count(DISTINCT coalesce(username, chr(0) || 'null')) AS n FROM u_valid)
SELECT 'users' AS table_name, (SELECT n FROM u_kept) AS written,
       (SELECT count(*) FROM u_valid) - (SELECT n FROM u_kept) AS taken,
       (SELECT count(*) FROM u_c WHERE nonblank AND NOT valid) AS malformed
UNION ALL
SELECT 'tweets', (SELECT count(*) FROM t_c WHERE valid), 0,
       (SELECT count(*) FROM t_c WHERE nonblank AND NOT valid)"""
