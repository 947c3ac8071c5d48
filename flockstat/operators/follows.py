"""Applying follow and unfollow commands to the ``users`` table.

Semantics, command by command in ``seq`` order (a repeated ``seq`` is a copy
and counts once; a null actor or target does nothing):

* ``follow(a, b)``: if some row of ``a`` lists ``b`` in ``following`` or some
  row of ``b`` lists ``a`` in ``followers``, nothing happens; otherwise ``b``
  is appended to ``following`` of every row of ``a`` and ``a`` to
  ``followers`` of every row of ``b`` (a missing side is skipped).
* ``unfollow(a, b)``: every copy of ``b`` leaves ``following`` of every row of
  ``a`` and every copy of ``a`` leaves ``followers`` of every row of ``b``.

Pairs do not interact, and an unfollow clears its pair on both sides, so the
whole log reduces per pair to: remove the pair if it has any unfollow, then
append it once at its first follow after its last unfollow -- or, for a pair
without unfollows, at its first follow unless the edge already existed.
This turns a sequential replay into grouped aggregates and joins:

1. one aggregate per ``(actor, target)`` gives the last unfollow and the
   first and last follow (partial aggregation absorbs hot pairs);
2. fresh pairs are checked against the starting edges, exploding only the
   arrays of the handles they name;
3. re-followed pairs look up their first follow after the last unfollow;
4. removals explode the arrays of the rows they touch, anti-join and regroup
   them in order; per-handle append
   lists (in ``seq`` order) are concatenated onto the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockstat.operators.graph import edge_exists, follow_edges
from flockstat.operators.ordering import number_in_buckets

#: Commands of one pair are put in order by so many sequence numbers at a time.
SEQ_SPAN = 1_000_000


def _empty_handles() -> Column:
    return F.array().cast("array<string>")


def clean_commands(log: DataFrame, ops: tuple[str, ...] = ("follow", "unfollow")) -> DataFrame:
    """Commands of the given kinds with both handles present: ``seq, op, actor, target``."""
    return (log.where(F.col("op").isin(*ops) & F.col("actor").isNotNull() & F.col("target").isNotNull())
            .select("seq", "op", "actor", "target"))


def pair_effects(users: DataFrame | None, commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Net effect of ``commands`` on ``users``: ``(removed, appended)``.

    Without ``users``, column ``has_edge`` of the commands tells which pairs had an edge before them.

    ``removed`` holds ``(actor, target)`` pairs to clear on both sides;
    ``appended`` holds ``(actor, target, seq)`` edges to append, ordered by ``seq``.
    """
    is_follow = F.col("op") == "follow"
    pairs = commands.groupBy("actor", "target").agg(
        F.max(F.when(~is_follow, F.col("seq"))).alias("last_unfollow"),
        F.min(F.when(is_follow, F.col("seq"))).alias("first_follow"),
        F.max(F.when(is_follow, F.col("seq"))).alias("last_follow"),
        *([] if users is not None else [F.max("has_edge").alias("has_edge")]))
    removed = pairs.where(F.col("last_unfollow").isNotNull()).select("actor", "target")

    # Only the arrays of handles named by fresh pairs can hold their edges.
    fresh = pairs.where(F.col("last_unfollow").isNull() & F.col("first_follow").isNotNull())
    if users is not None:
        fresh = edge_exists(fresh, users, "actor", "target")
    fresh = fresh.where(~F.col("has_edge")).select("actor", "target", F.col("first_follow").alias("seq"))

    reopened_pairs = (pairs.where(F.col("last_follow") > F.col("last_unfollow"))
                      .select("actor", "target", "last_unfollow"))
    reopened = (commands.where(is_follow).join(reopened_pairs, ["actor", "target"], "inner")
                .where(F.col("seq") > F.col("last_unfollow"))
                .groupBy("actor", "target").agg(F.min("seq").alias("seq")))
    return removed, fresh.unionByName(reopened)


def _appends(appended: DataFrame | None, owner: str, other: str, name: str) -> DataFrame | None:
    """Per handle ``owner``: the ``other`` handles to append, in ``seq`` order."""
    if appended is None:
        return None
    return (appended.groupBy(F.col(owner).alias("__h"))
            .agg(F.array_sort(F.collect_list(F.struct("seq", other))).alias("__s"))
            .select("__h", F.transform("__s", lambda s: s[other]).alias(name)))


def _without(rows: DataFrame, column: str, drops: DataFrame) -> DataFrame:
    """``rid, <column>``: each row's array minus every copy of its handle's dropped elements.

    Elements are exploded with their positions, dropped with an anti-join on
    (handle, element) and gathered back in position order, so the cost is
    linear in the array and drop-set sizes even for a very popular account.
    A null array stays null; an array that loses every element becomes empty.
    """
    pieces = rows.select("__rid", "username", F.posexplode(column).alias("__p", "__x"))
    kept = pieces.join(drops, (pieces["username"] == drops["__h"]) & (pieces["__x"] == drops["__y"]), "left_anti")
    gathered = (kept.groupBy("__rid")
                .agg(F.array_sort(F.collect_list(F.struct("__p", "__x"))).alias("__s"))
                .select("__rid", F.transform("__s", lambda s: s["__x"]).alias("__kept")))
    base = rows.select("__rid", column)
    return (base.join(gathered, "__rid", "left")
            .select("__rid", F.when(F.col(column).isNull(), F.lit(None).cast("array<string>"))
                    .otherwise(F.coalesce("__kept", _empty_handles())).alias(column)))


def _append(arr: Column, add: Column) -> Column:
    return F.when(add.isNull(), arr).otherwise(F.concat(F.coalesce(arr, _empty_handles()), add))


def apply_effects(users: DataFrame, removed: DataFrame, appended: DataFrame | None) -> DataFrame:
    """Apply per-pair effects to every row of the affected handles; other rows pass unchanged.

    Rows that lose handles are written once to the shared folder with a row id (stable if a
    task is retried) and cleaned by ``_without``, which is linear in the sizes of arrays and
    removals.  Appends are concatenated per row.
    """
    from flockstat.session import new_workspace

    spark = users.sparkSession
    cols = users.columns
    drop_out = removed.select(F.col("actor").alias("__h"), F.col("target").alias("__y")).distinct()
    drop_in = removed.select(F.col("target").alias("__h"), F.col("actor").alias("__y")).distinct()
    touched = drop_out.select("__h").union(drop_in.select("__h")).distinct()

    stored_at = new_workspace(spark, "follow-rewrite")
    (users.join(touched, users["username"] == touched["__h"], "left")
     .select(*cols, F.col("__h").isNotNull().alias("__hit"), F.monotonically_increasing_id().alias("__rid")).write.parquet(stored_at))
    rows = spark.read.parquet(stored_at)
    hit = rows.where("__hit")
    cleaned = (hit.drop("following", "followers")
               .join(_without(hit, "following", drop_out), "__rid")
               .join(_without(hit, "followers", drop_in), "__rid")
               .select(*cols))
    result = rows.where("NOT __hit").select(*cols).unionByName(cleaned)

    out_add = _appends(appended, "actor", "target", "__out_add")
    in_add = _appends(appended, "target", "actor", "__in_add")
    if out_add is None:
        return result
    joined = (result.join(out_add, result["username"] == out_add["__h"], "left").drop("__h")
              .join(in_add, result["username"] == in_add["__h"], "left").drop("__h"))
    return (joined.withColumn("following", _append(F.col("following"), F.col("__out_add")))
            .withColumn("followers", _append(F.col("followers"), F.col("__in_add")))
            .select(*cols))


def apply_follow_log(users: DataFrame, log: DataFrame) -> DataFrame:
    """The users snapshot after the whole follow / unfollow log."""
    removed, appended = pair_effects(users, clean_commands(log))
    return apply_effects(users, removed, appended)


def apply_follows(users: DataFrame, log: DataFrame) -> DataFrame:
    """The users snapshot after only the follow commands of the log (idempotent)."""
    removed, appended = pair_effects(users, clean_commands(log, ("follow",)))
    return apply_effects(users, removed, appended)


def apply_unfollows(users: DataFrame, log: DataFrame) -> DataFrame:
    """The users snapshot after only the unfollow commands (order and repeats do not matter)."""
    removed = clean_commands(log, ("unfollow",)).select("actor", "target").distinct()
    return apply_effects(users, removed, None)


def _turns(users: DataFrame, log: DataFrame, standing: DataFrame, span: int) -> DataFrame:
    """Commands that begin or end an edge: ``seq, op, actor, target, issued_at, part, stood``.

    ``stood`` tells whether the edge was there before the log.  A command changes something if the
    pair's previous one was of the other kind.  That one is looked up within ``span`` sequence
    numbers, or is the last one of the pair's part before, so a busy pair is never sorted in one task.
    """
    pair = ["actor", "target"]
    handles = users.where(F.col("username").isNotNull()).select("username").distinct()
    known = [handles.select(F.col("username").alias(c), F.lit(True).alias(f"{c}_known")) for c in pair]
    commands = (log.where(F.col("op").isin("follow", "unfollow") & F.col("actor").isNotNull() & F.col("target").isNotNull())
                .select("seq", "op", *pair, "issued_at").dropDuplicates(["seq"])
                .join(known[0], "actor", "left").join(known[1], "target", "left")
                .where("actor_known OR target_known").drop("actor_known", "target_known")
                .withColumn("part", F.floor(F.col("seq") / span)))
    last = commands.groupBy(*pair, "part").agg(F.max_by("op", "seq").alias("last"))
    before = last.withColumn("before", F.lag("last").over(Window.partitionBy(*pair).orderBy("part"))).drop("last")
    stood = standing.select(F.col("follower").alias("actor"), F.col("followee").alias("target"), F.lit(True).alias("stood"))
    inside = commands.withColumn("previous", F.lag("op").over(Window.partitionBy(*pair, "part").orderBy("seq")))
    at_first = F.when(F.col("stood"), F.lit("follow")).otherwise(F.lit("unfollow"))
    return (inside.join(before, [*pair, "part"]).join(stood, pair, "left")
            .where(F.col("op") != F.coalesce("previous", "before", at_first))
            .select("seq", "op", *pair, "issued_at", "part", F.coalesce("stood", F.lit(False)).alias("stood")))


def follow_history(users: DataFrame, log: DataFrame, span: int = SEQ_SPAN) -> DataFrame:
    """Every unbroken period in which an edge stood, from the state before the log to the one after it.

    ``follower, followee, period, began_seq, began_at, ended_seq, ended_at``: the beginning is null
    for edges older than the log, the end for those that still stand.  The graph as of a moment is
    the periods that began before it and had not ended.

    Beginnings and ends of a pair alternate, so the n-th end closes the n-th period and no row has
    to look for its counterpart.
    """
    from flockstat.session import new_workspace

    standing = follow_edges(users).select("follower", "followee")
    stored_at = new_workspace(users.sparkSession, "follow-turns")
    _turns(users, log, standing, span).write.parquet(stored_at)
    turns = users.sparkSession.read.parquet(stored_at).withColumn("part", -F.col("part"))
    numbered = number_in_buckets(turns, [F.asc("seq")], "part", ["actor", "target", "op"])
    begins = F.col("op") == "follow"
    moment = F.struct("seq", "issued_at")
    changes = numbered.select(
        F.col("actor").alias("follower"), F.col("target").alias("followee"),
        (F.col("pos") + F.when(begins & F.col("stood"), 1).otherwise(0)).cast("int").alias("period"),
        F.when(begins, moment).alias("began"), F.when(~begins, moment).alias("ended"))
    older = standing.withColumn("period", F.lit(1))
    periods = changes.unionByName(older, allowMissingColumns=True).groupBy("follower", "followee", "period").agg(
        F.max("began").alias("began"), F.max("ended").alias("ended"))
    return periods.select("follower", "followee", "period", F.col("began.seq").alias("began_seq"), F.col("began.issued_at").alias("began_at"),
                          F.col("ended.seq").alias("ended_seq"), F.col("ended.issued_at").alias("ended_at"))
