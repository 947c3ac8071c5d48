"""Follow-graph update jobs: apply a command log and store the new users snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstat import schemas
from flockstat.operators import follows as FO
from flockstat.session import new_workspace, use_utc
from flockstat.sources.store import TableStore
from flockstat.sources.tables import scan_table


def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, new_workspace(spark, "follows"))


def _run(spark: SparkSession, root: str, store: TableStore | None, update) -> DataFrame:
    use_utc(spark)
    users = scan_table(spark, root, "users")
    log = scan_table(spark, root, "follow_log")
    snapshot = update(users, log).select(*schemas.USERS.fieldNames())
    # The new snapshot goes to a new version; the table being read is never overwritten.
    return _store(spark, store).replace("users", snapshot)


def apply_follow_log(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Apply the whole follow / unfollow log and return the stored users snapshot."""
    return _run(spark, root, store, FO.apply_follow_log)


def apply_follows_only(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Apply only the follow commands and return the stored users snapshot."""
    return _run(spark, root, store, FO.apply_follows)


def apply_unfollows_only(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Apply only the unfollow commands and return the stored users snapshot."""
    return _run(spark, root, store, FO.apply_unfollows)


def _follow_log_sql(ops: str) -> str:
    """The per-pair rule in SQL: clear pairs with an unfollow, append first follows after it."""
    return f"""
WITH c AS (
  SELECT DISTINCT seq, op, actor, target FROM follow_log
  WHERE actor IS NOT NULL AND target IS NOT NULL AND op IN ({ops})
),
e AS (
  SELECT DISTINCT follower, followee FROM (
    SELECT username AS follower, unnest(following) AS followee FROM users
    UNION ALL SELECT unnest(followers) AS follower, username AS followee FROM users
  ) WHERE follower IS NOT NULL AND followee IS NOT NULL
),
p AS (SELECT actor, target, max(seq) FILTER (WHERE op = 'unfollow') AS u FROM c GROUP BY actor, target),
eff AS (
  SELECT c.actor, c.target, min(c.seq) AS seq
  FROM c JOIN p ON c.actor = p.actor AND c.target = p.target
  WHERE c.op = 'follow' AND ((p.u IS NOT NULL AND c.seq > p.u) OR (p.u IS NULL AND NOT EXISTS (
    SELECT 1 FROM e WHERE e.follower = c.actor AND e.followee = c.target)))
  GROUP BY c.actor, c.target
),
rm AS (SELECT actor, target FROM p WHERE u IS NOT NULL),
out_rm AS (SELECT actor AS h, list(target) AS l FROM rm GROUP BY actor),
out_add AS (SELECT actor AS h, list(target ORDER BY seq) AS l FROM eff GROUP BY actor),
in_rm AS (SELECT target AS h, list(actor) AS l FROM rm GROUP BY target),
in_add AS (SELECT target AS h, list(actor ORDER BY seq) AS l FROM eff GROUP BY target),
kept AS (
  SELECT u.*, oa.l AS out_add, ia.l AS in_add,
         CASE WHEN orm.l IS NULL THEN u.following
              ELSE list_filter(u.following, lambda x: NOT coalesce(list_contains(orm.l, x), false)) END AS kf,
         CASE WHEN irm.l IS NULL THEN u.followers
              ELSE list_filter(u.followers, lambda x: NOT coalesce(list_contains(irm.l, x), false)) END AS kr
  FROM users u
  LEFT JOIN out_rm orm ON orm.h = u.username LEFT JOIN out_add oa ON oa.h = u.username
  LEFT JOIN in_rm irm ON irm.h = u.username LEFT JOIN in_add ia ON ia.h = u.username
)
SELECT username, name,
       CASE WHEN out_add IS NULL THEN kf ELSE list_concat(coalesce(kf, []), out_add) END AS following,
       CASE WHEN in_add IS NULL THEN kr ELSE list_concat(coalesce(kr, []), in_add) END AS followers,
       password, date
FROM kept"""


APPLY_FOLLOW_LOG_SQL = _follow_log_sql("'follow', 'unfollow'")
APPLY_FOLLOWS_ONLY_SQL = _follow_log_sql("'follow'")
APPLY_UNFOLLOWS_ONLY_SQL = _follow_log_sql("'unfollow'")


def follow_history(spark: SparkSession, root: str) -> DataFrame:
    """When each follow edge began and ended, by the command log."""
    use_utc(spark)
    return FO.follow_history(scan_table(spark, root, "users"), scan_table(spark, root, "follow_log"))


FOLLOW_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT follower, followee FROM (
    SELECT username AS follower, unnest(following) AS followee FROM users
    UNION ALL SELECT unnest(followers) AS follower, username AS followee FROM users
  ) WHERE follower IS NOT NULL AND followee IS NOT NULL
),
c AS (
  SELECT DISTINCT seq, op, actor AS follower, target AS followee, timezone('UTC', issued_at) AS moment FROM follow_log
  WHERE op IN ('follow', 'unfollow') AND actor IS NOT NULL AND target IS NOT NULL
    AND (actor IN (SELECT username FROM users) OR target IN (SELECT username FROM users))
  UNION ALL SELECT NULL, 'follow', follower, followee, NULL FROM e
),
turns AS (
  SELECT * FROM c QUALIFY op <> coalesce(lag(op) OVER (PARTITION BY follower, followee ORDER BY seq NULLS FIRST), 'unfollow')
),
spans AS (
  SELECT follower, followee, op, seq AS began_seq, moment AS began_at,
         lead(seq) OVER w AS ended_seq, lead(moment) OVER w AS ended_at
  FROM turns WINDOW w AS (PARTITION BY follower, followee ORDER BY seq NULLS FIRST)
)
SELECT follower, followee,
       CAST(row_number() OVER (PARTITION BY follower, followee ORDER BY began_seq NULLS FIRST) AS INTEGER) AS period,
       began_seq, began_at, ended_seq, ended_at
FROM spans WHERE op = 'follow'"""
