"""Reads of the follow graph, which each ``users`` row stores twice.

``following`` lists whom the row's handle follows and ``followers`` who
follows it.  The two arrays are kept as given: an edge may be recorded on one
side only, repeat, point at itself or at a handle without a row.  Every
operator here works on exploded ``(follower, followee)`` rows and plain
equi-joins, so the graph is never gathered per handle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstat.operators.ordering import number_rows, top_k_within
from flockstat.session import new_workspace

#: Edges of a task that walks two steps through the graph.
TASK_EDGES = 100_000


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def following_entries(users: DataFrame) -> DataFrame:
    """One row per element of each ``following`` array: ``username, pos, followee``."""
    return users.select("username", F.posexplode("following").alias("__p", "followee")).select(
        "username", (F.col("__p") + 1).cast("int").alias("pos"), "followee")


def follower_entries(users: DataFrame) -> DataFrame:
    """One row per element of each ``followers`` array: ``username, pos, follower``."""
    return users.select("username", F.posexplode("followers").alias("__p", "follower")).select(
        "username", (F.col("__p") + 1).cast("int").alias("pos"), "follower")


def following_edges(users: DataFrame) -> DataFrame:
    """Distinct ``(follower, followee)`` edges recorded by ``following`` arrays."""
    return (users.select(F.col("username").alias("follower"), F.explode("following").alias("followee"))
            .where(F.col("follower").isNotNull() & F.col("followee").isNotNull())
            .distinct())


def followers_edges(users: DataFrame) -> DataFrame:
    """Distinct ``(follower, followee)`` edges recorded by ``followers`` arrays."""
    return (users.select(F.explode("followers").alias("follower"), F.col("username").alias("followee"))
            .where(F.col("follower").isNotNull() & F.col("followee").isNotNull())
            .distinct())


def follow_edges(users: DataFrame) -> DataFrame:
    """Every distinct edge with the sides recording it: ``follower, followee, in_following, in_followers``.

    Both explodes feed one aggregate on the edge, with map-side combining.
    """
    out_side = users.select(F.col("username").alias("follower"), F.explode("following").alias("followee"),
                            F.lit(True).alias("f"), F.lit(False).alias("r"))
    in_side = users.select(F.explode("followers").alias("follower"), F.col("username").alias("followee"),
                           F.lit(False).alias("f"), F.lit(True).alias("r"))
    both = out_side.unionByName(in_side).where(F.col("follower").isNotNull() & F.col("followee").isNotNull())
    return both.groupBy("follower", "followee").agg(F.max("f").alias("in_following"),
                                                    F.max("r").alias("in_followers"))


def one_sided_edges(users: DataFrame) -> DataFrame:
    """Edges recorded by exactly one side: ``follower, followee, side``."""
    edges = follow_edges(users).where(F.col("in_following") != F.col("in_followers"))
    side = F.when(F.col("in_following"), F.lit("following_only")).otherwise(F.lit("followers_only"))
    return edges.select("follower", "followee", side.alias("side"))


def dangling_edges(users: DataFrame) -> DataFrame:
    """Edges with a side that has no ``users`` row: ``follower, followee, missing``.

    Two joins against the distinct handles; adaptive execution turns them into
    broadcasts when the handle set is small at run time.
    """
    handles = users.where(F.col("username").isNotNull()).select("username").distinct()
    edges = follow_edges(users).select("follower", "followee")
    marked = (edges
              .join(handles.select(F.col("username").alias("follower"), F.lit(True).alias("__a")), "follower", "left")
              .join(handles.select(F.col("username").alias("followee"), F.lit(True).alias("__b")), "followee", "left"))
    missing = (F.when(F.col("__a").isNull() & F.col("__b").isNull(), F.lit("both"))
               .when(F.col("__a").isNull(), F.lit("follower"))
               .when(F.col("__b").isNull(), F.lit("followee")))
    return marked.where(missing.isNotNull()).select("follower", "followee", missing.alias("missing"))


def _rows_of(users: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``users`` rows whose handle is one of the non-null values of ``keys[key]``."""
    wanted = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("username")).distinct()
    return users.join(wanted, "username", "left_semi")


def is_following(pairs: DataFrame, users: DataFrame, viewer: str = "viewer", target: str = "target") -> DataFrame:
    """Add ``is_following``: some row of ``viewer`` lists ``target`` in ``following``.

    The followers arrays are not consulted, as the profile button does not.
    Only the requested viewers' rows are exploded.
    """
    edges = following_edges(_rows_of(users, pairs, viewer)).withColumn("__edge", F.lit(True))
    joined = pairs.join(edges, (pairs[viewer] == edges["follower"]) & (pairs[target] == edges["followee"]), "left")
    return joined.select(*[pairs[c] for c in pairs.columns],
                         F.coalesce(F.col("__edge"), F.lit(False)).alias("is_following"))


def edge_exists(pairs: DataFrame, users: DataFrame, actor: str = "actor", target: str = "target") -> DataFrame:
    """Add ``has_edge``: either side records ``actor -> target`` (the follow and unfollow guard).

    Only the actors' ``following`` arrays and the targets' ``followers``
    arrays can record a requested edge, so only those rows are exploded.
    """
    out_side = following_edges(_rows_of(users, pairs, actor))
    in_side = followers_edges(_rows_of(users, pairs, target))
    edges = out_side.unionByName(in_side).distinct().withColumn("__edge", F.lit(True))
    joined = pairs.join(edges, (pairs[actor] == edges["follower"]) & (pairs[target] == edges["followee"]), "left")
    return joined.select(*[pairs[c] for c in pairs.columns],
                         F.coalesce(F.col("__edge"), F.lit(False)).alias("has_edge"))


def follow_list_pages(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Answer ``following`` / ``followers`` page requests with the target's stored lists.

    Requests join the target's ``users`` rows first (many requests to one row,
    which skew-join splitting handles), and each list is exploded after the
    join, so a popular account's long list is produced in parallel.
    """
    req = requests.where(F.col("kind").isin("following", "followers") & F.col("target").isNotNull())
    rows = users.where(F.col("username").isNotNull()).select(
        F.col("username").alias("__u"), "following", "followers")
    joined = req.join(rows, req["target"] == rows["__u"], "inner")
    chosen = F.when(F.col("kind") == "following", F.col("following")).otherwise(F.col("followers"))
    return joined.select("request_id", "kind", "target", F.posexplode(chosen).alias("__p", "handle")).select(
        "request_id", "kind", "target", (F.col("__p") + 1).cast("int").alias("pos"), "handle")


def followed_sets(users: DataFrame, viewers: DataFrame) -> DataFrame:
    """Distinct ``(viewer, followee)`` over all rows of each requested viewer's handle."""
    wanted = viewers.select(F.col("viewer").alias("username")).distinct()
    rows = users.join(wanted, "username", "left_semi")
    return (rows.select(F.col("username").alias("viewer"), F.explode("following").alias("followee"))
            .where(F.col("followee").isNotNull()).distinct())


def follow_counts(users: DataFrame) -> DataFrame:
    """Per stored handle: distinct accounts it follows and distinct followers, either side counted.

    Counts come from the distinct edge table with two partial aggregates;
    handles without edges get zeros.
    """
    edges = follow_edges(users).select("follower", "followee")
    out_deg = edges.groupBy(F.col("follower").alias("username")).agg(F.count(F.lit(1)).alias("following"))
    in_deg = edges.groupBy(F.col("followee").alias("username")).agg(F.count(F.lit(1)).alias("followers"))
    handles = users.where(F.col("username").isNotNull()).select("username").distinct()
    return (handles.join(out_deg, "username", "left").join(in_deg, "username", "left")
            .select("username", F.coalesce("following", F.lit(0)).alias("following"),
                    F.coalesce("followers", F.lit(0)).alias("followers")))


def mutual_follows(users: DataFrame) -> DataFrame:
    """Pairs of distinct handles that follow each other (each direction on either side).

    ``user_a < user_b``.  One aggregate per unordered pair notes which directions are recorded.
    """
    out_side = users.select(F.col("username").alias("follower"), F.explode("following").alias("followee"))
    in_side = users.select(F.explode("followers").alias("follower"), F.col("username").alias("followee"))
    pairs = out_side.unionByName(in_side).where(F.col("follower") != F.col("followee"))
    upward = F.col("follower") < F.col("followee")
    return (pairs.groupBy(F.least("follower", "followee").alias("user_a"), F.greatest("follower", "followee").alias("user_b"))
            .agg(F.max(upward).alias("__up"), F.min(upward).alias("__down"))
            .where(F.col("__up") & ~F.col("__down")).select("user_a", "user_b"))


def numbered_accounts(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All stored accounts and the distinct edges between two different ones, either side recording them.

    Accounts are ``username`` and ``id``, numbered in the order of their handles.  Edges are the ids ``follower`` and
    ``followee``: a job that moves or counts edges many times then never moves their handles.
    """
    handles = users.where(F.col("username").isNotNull()).select("username").distinct()
    accounts = _stored(number_rows(handles, [F.asc("username")], pos="id"), "accounts")
    edges = follow_edges(users).where(F.col("follower") != F.col("followee")).select("follower", "followee")
    for side in ("follower", "followee"):
        ids = accounts.select(F.col("username").alias(side), F.col("id").alias("__id"))
        edges = edges.join(ids, side).drop(side).withColumnRenamed("__id", side)
    return accounts, _stored(edges, "account-edges")


def follow_suggestions(users: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` accounts to follow per account: ``username, rank, suggestion, shared``.

    ``shared`` counts the followed accounts that follow the suggestion.  Existing edges take
    part in the same aggregate as the two-step paths, which removes them without another join.
    Tasks get a bounded number of edges, since each edge becomes many paths.
    """
    accounts, edges = numbered_accounts(users)
    tasks = max(int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-edges.count() // TASK_EDGES))
    onward = edges.select(F.col("follower").alias("followee"), F.col("followee").alias("suggestion"))
    paths = (edges.repartition(tasks, "followee").join(onward.repartition(tasks, "followee").hint("merge"), "followee")
             .where(F.col("follower") != F.col("suggestion")))
    known = edges.select("follower", F.col("followee").alias("suggestion"), F.lit(True).alias("known"))
    counted = (paths.select("follower", "suggestion", F.lit(False).alias("known")).unionByName(known).repartition(tasks, "follower")
               .groupBy("follower", "suggestion").agg(F.count(F.lit(1)).alias("shared"), F.max("known").alias("known")))
    best = top_k_within(counted.where(~F.col("known")), [F.desc("shared"), F.asc("suggestion")], ["follower"], k, pos="rank")
    named = (best.join(accounts.select(F.col("id").alias("follower"), "username"), "follower")
             .join(accounts.select(F.col("id").alias("suggestion"), F.col("username").alias("__name")), "suggestion"))
    return named.select("username", F.col("rank").cast("int").alias("rank"), F.col("__name").alias("suggestion"), "shared")


def account_influence(users: DataFrame, damping: float = 0.85, tolerance: float = 4e-4) -> DataFrame:
    """PageRank of every stored account, within ``tolerance`` of its true score: ``username, score``.

    An account that follows nobody hands its score to all alike.  That only scales every score, so
    the unscaled scores ``1 + damping * (shares of the followers)`` are solved and divided by
    their sum.  Each step passes on what the last one changed; once no account changes by more
    than ``tolerance``, no score is further off than that part of itself.  Every step is stored.

    A step moves one row of numbers per account that follows others, and one number per edge at most.
    """
    accounts, edges = numbered_accounts(users)
    followed = F.sort_array(F.collect_list("followee"))
    lists = _stored(edges.groupBy(F.col("follower").alias("id")).agg(followed.alias("followed")), "followed")

    def passed_on(scores: DataFrame, change: str) -> DataFrame:
        share = F.lit(damping) / F.size("followed") * F.col(change)
        flow = lists.join(scores.select("id", change), "id").select(share.alias("__share"), F.explode("followed").alias("id"))
        return flow.groupBy("id").agg(F.sum("__share").alias("__passed"))

    start = 1 / (1 - damping)
    scores = accounts.select("id", F.lit(start).alias("score"))
    received = F.coalesce("__passed", F.lit(0.0))
    change = (F.lit(1 - start) + received).alias("change")
    scores = _stored(scores.join(passed_on(scores, "score"), "id", "left").select("id", "score", change), "influence")
    while (scores.agg(F.max(F.abs("change"))).first()[0] or 0) > tolerance:
        scores = _stored(scores.join(passed_on(scores, "change"), "id", "left").select(
            "id", (F.col("score") + F.col("change")).alias("score"), received.alias("change")), "influence")
    total = scores.agg(F.sum("score")).scalar()
    return scores.join(accounts, "id").select("username", (F.col("score") / total).alias("score"))


def repair_follow_lists(users: DataFrame) -> DataFrame:
    """``users`` with both lists naming every edge of the row's handle once.

    A list keeps its own entries in stored order, without nulls and repeats, and gains the edges
    recorded elsewhere in ascending order.  Rows without a handle stay as they are.
    Edges that each row of a handle already lists are not gathered again.
    """
    rows = users.where(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("__rows"))

    def lacking(own: str, other: str) -> DataFrame:
        """Per handle, the sorted edges that some of its rows do not have in the list ``own``."""
        listed = users.select("username", F.explode(F.array_distinct(own)).alias("x"), F.lit(1).alias("__listed"))
        recorded = users.select(F.explode(other).alias("username"), F.col("username").alias("x"), F.lit(0).alias("__listed"))
        edges = listed.unionByName(recorded).where(F.col("username").isNotNull() & F.col("x").isNotNull())
        counted = edges.groupBy("username", "x").agg(F.sum("__listed").alias("__listed"))
        return (counted.join(rows, "username").where(F.col("__listed") < F.col("__rows"))
                .groupBy("username").agg(F.sort_array(F.collect_list("x")).alias(f"__{own}")))

    def repaired(own: str) -> Column:
        kept = F.array_distinct(F.array_compact(F.coalesce(own, F.array().cast("array<string>"))))
        gained = F.coalesce(f"__{own}", F.array().cast("array<string>"))
        return F.when(F.col("username").isNull(), F.col(own)).otherwise(F.array_distinct(F.concat(kept, gained))).alias(own)

    joined = (users.join(lacking("following", "followers"), "username", "left")
              .join(lacking("followers", "following"), "username", "left"))
    return joined.select(*[repaired(c) if c in ("following", "followers") else F.col(c) for c in users.columns])
