"""Follow-graph read jobs: lists, edges, audits, follow flags and list pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.operators import graph as G
from flockstat.session import new_workspace, use_utc
from flockstat.sources.store import TableStore
from flockstat.sources.tables import scan_table


def _users(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, root, "users")


def _profile_requests(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "page_requests").where(F.col("kind") == "profile").select(
        "request_id", "viewer", "target")


def following_lists(spark: SparkSession, root: str) -> DataFrame:
    """Whom each account follows, in stored order: username, pos, followee."""
    return G.following_entries(_users(spark, root))


def followers_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each account's stored followers, in stored order: username, pos, follower."""
    return G.follower_entries(_users(spark, root))


def follow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct follow edges with the sides that record them."""
    return G.follow_edges(_users(spark, root))


def one_sided_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges recorded in only one of the two stored arrays."""
    return G.one_sided_edges(_users(spark, root))


def dangling_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges to or from a handle with no stored account."""
    return G.dangling_edges(_users(spark, root))


def follow_flags(spark: SparkSession, root: str) -> DataFrame:
    """For each profile request, whether the viewer follows the target."""
    return G.is_following(_profile_requests(spark, root), _users(spark, root))


def edge_presence(spark: SparkSession, root: str) -> DataFrame:
    """For each profile request, whether either side records the viewer -> target edge."""
    pairs = _profile_requests(spark, root).select("request_id", F.col("viewer").alias("actor"), "target")
    return G.edge_exists(pairs, _users(spark, root))


def follow_list_pages(spark: SparkSession, root: str) -> DataFrame:
    """All following / followers page requests answered with the stored lists."""
    requests = scan_table(spark, root, "page_requests").select("request_id", "kind", "target")
    return G.follow_list_pages(requests, _users(spark, root))


def follow_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten accounts to follow per account: those that most of its followed accounts follow."""
    return G.follow_suggestions(_users(spark, root))


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Each account's influence: being followed by influential accounts counts more."""
    return G.account_influence(_users(spark, root))


_EDGES = """
WITH e AS (
  SELECT username AS follower, unnest(following) AS followee, true AS f, false AS r FROM users
  UNION ALL
  SELECT unnest(followers) AS follower, username AS followee, false, true FROM users
),
edges AS (
  SELECT follower, followee, bool_or(f) AS in_following, bool_or(r) AS in_followers
  FROM e WHERE follower IS NOT NULL AND followee IS NOT NULL GROUP BY follower, followee
)"""

FOLLOWING_LISTS_SQL = """
SELECT username, CAST(generate_subscripts(following, 1) AS INTEGER) AS pos, unnest(following) AS followee FROM users"""

FOLLOWERS_LISTS_SQL = """
SELECT username, CAST(generate_subscripts(followers, 1) AS INTEGER) AS pos, unnest(followers) AS follower FROM users"""

FOLLOW_EDGES_SQL = _EDGES + " SELECT * FROM edges"

ONE_SIDED_EDGES_SQL = _EDGES + """
SELECT follower, followee, CASE WHEN in_following THEN 'following_only' ELSE 'followers_only' END AS side
FROM edges WHERE in_following <> in_followers"""

DANGLING_EDGES_SQL = _EDGES + """,
h AS (SELECT DISTINCT username FROM users WHERE username IS NOT NULL),
m AS (
  SELECT follower, followee,
         follower NOT IN (SELECT username FROM h) AS a, followee NOT IN (SELECT username FROM h) AS b
  FROM edges
)
SELECT follower, followee, CASE WHEN a AND b THEN 'both' WHEN a THEN 'follower' ELSE 'followee' END AS missing
FROM m WHERE a OR b"""

FOLLOW_FLAGS_SQL = """
SELECT request_id, viewer, target,
       EXISTS (SELECT 1 FROM users u WHERE u.username = p.viewer AND list_contains(u.following, p.target))
         AND p.target IS NOT NULL AS is_following
FROM page_requests p WHERE kind = 'profile'"""

EDGE_PRESENCE_SQL = """
SELECT request_id, viewer AS actor, target,
       p.target IS NOT NULL AND (
         EXISTS (SELECT 1 FROM users u WHERE u.username = p.viewer AND list_contains(u.following, p.target))
         OR EXISTS (SELECT 1 FROM users u WHERE u.username = p.target AND list_contains(u.followers, p.viewer))
       ) AS has_edge
FROM page_requests p WHERE kind = 'profile'"""

FOLLOW_LIST_PAGES_SQL = """
WITH j AS (
  SELECT p.request_id, p.kind, p.target, CASE WHEN p.kind = 'following' THEN u.following ELSE u.followers END AS l
  FROM page_requests p JOIN users u ON u.username = p.target
  WHERE p.kind IN ('following', 'followers')
)
SELECT request_id, kind, target, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS handle FROM j"""


def follow_counts(spark: SparkSession, root: str) -> DataFrame:
    """Following and follower counts of every stored handle, from both arrays."""
    return G.follow_counts(_users(spark, root))


FOLLOW_COUNTS_SQL = _EDGES + """
SELECT h.username,
       (SELECT count(*) FROM edges e WHERE e.follower = h.username) AS following,
       (SELECT count(*) FROM edges e WHERE e.followee = h.username) AS followers
FROM (SELECT DISTINCT username FROM users WHERE username IS NOT NULL) h"""


def mutual_follows(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of accounts that follow each other, recorded on either side."""
    return G.mutual_follows(_users(spark, root))


MUTUAL_FOLLOWS_SQL = _EDGES + """
SELECT a.follower AS user_a, a.followee AS user_b
FROM edges a JOIN edges b ON b.follower = a.followee AND b.followee = a.follower
WHERE a.follower < a.followee"""


def repair_follow_lists(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Store a users snapshot whose two follow lists agree, and return it."""
    store = store or TableStore(spark, new_workspace(spark, "repaired"))
    return store.replace("users", G.repair_follow_lists(_users(spark, root)))


REPAIR_FOLLOW_LISTS_SQL = _EDGES + """,
o AS (SELECT follower AS username, list(followee ORDER BY followee) AS l FROM edges GROUP BY follower),
i AS (SELECT followee AS username, list(follower ORDER BY follower) AS l FROM edges GROUP BY followee),
own AS (
  SELECT *, list_filter(coalesce(following, []), lambda x: x IS NOT NULL) AS f,
         list_filter(coalesce(followers, []), lambda x: x IS NOT NULL) AS r
  FROM users
)
SELECT u.username, u.name,
       CASE WHEN u.username IS NULL THEN following
            ELSE list_concat(list_filter(f, lambda x, n: list_position(f, x) = n),
                             list_filter(coalesce(o.l, []), lambda x: NOT list_contains(f, x))) END AS following,
       CASE WHEN u.username IS NULL THEN followers
            ELSE list_concat(list_filter(r, lambda x, n: list_position(r, x) = n),
                             list_filter(coalesce(i.l, []), lambda x: NOT list_contains(r, x))) END AS followers,
       u.password, u.date
FROM own u LEFT JOIN o ON o.username = u.username LEFT JOIN i ON i.username = u.username"""

FOLLOW_SUGGESTIONS_SQL = _EDGES + """,
a AS (SELECT DISTINCT username FROM users WHERE username IS NOT NULL),
g AS (SELECT follower, followee FROM edges WHERE follower <> followee
      AND follower IN (SELECT username FROM a) AND followee IN (SELECT username FROM a)),
s AS (SELECT x.follower AS username, y.followee AS suggestion, count(*) AS shared
      FROM g x JOIN g y ON x.followee = y.follower WHERE x.follower <> y.followee GROUP BY ALL),
r AS (SELECT s.*, row_number() OVER (PARTITION BY username ORDER BY shared DESC, suggestion) AS rank
      FROM s ANTI JOIN g ON g.follower = s.username AND g.followee = s.suggestion)
SELECT username, CAST(rank AS INTEGER) AS rank, suggestion, shared FROM r WHERE rank <= 10"""
