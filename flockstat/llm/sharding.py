"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents of one group are linked, for example those with equal texts.  All start in a shard chosen
by hash.  In every round, a group votes by bytes for the shard that most of it is in, or for several if it is
larger than a shard, and its other members want to move there.  How much may move from one shard to another is a quota:
what two shards exchange, and what still has room.  A group's members move together.

Documents without links then level the shards: the longest go, one by one, where most room is left, and
all others are poured in along their running total.  So sizes differ by two of the shorter documents at most, as long as
these can fill the gaps.  Shards that linked documents alone overfill give some of them up first.

Votes are joined by group and a salt, so a group may hold any share of the rows.  Quotas are a table
of shards by shards.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, stored
from flockstat.operators.ordering import number_rows

SHARDS = 16

#: Rounds of votes at most; they end once nothing moves.
ROUNDS = 6

#: Documents placed one by one, the longest that have no links.
LONGEST = 4096

#: Rows of one running total.
RUN_ROWS = 100_000

SALTS = 8

_PARTS = 1 << 20


def _share(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on nothing but the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(_PARTS)) / _PARTS


def votes(placed: DataFrame, room: float) -> DataFrame:
    """``group`` and ``homes``, the shards it votes for, of every group of several documents.

    A group larger than ``room`` gets as many shards as it fills.
    """
    held = placed.groupBy("group", "shard").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct("size", F.xxhash64("group", "shard").alias("tie"), "shard")), asc=False)
    groups = held.groupBy("group").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), ranked.alias("ranked")).where("n > 1")
    return groups.select("group", F.slice("ranked.shard", 1, F.ceil(F.col("size") / room).cast("int")).alias("homes"))


def quotas(demand: np.ndarray, loads: np.ndarray, room: float) -> np.ndarray:
    """Share of each wish, from row to column, that keeps all ``loads`` within ``room``."""
    exchanged = np.minimum(demand, demand.T)
    rest = demand - exchanged
    arriving = rest.sum(axis=0)
    free = np.clip((room - loads) / np.maximum(arriving, 1), 0, 1)
    return (exchanged + rest * free) / np.maximum(demand, 1)


def propagate(placed: DataFrame, shards: int, room: float, rounds: int = ROUNDS) -> DataFrame:
    """Move linked documents towards their group; adds ``linked``."""
    for step in range(rounds):
        homes = votes(placed, room).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        voted = placed.drop("linked").withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(homes, ["group", "salt"], "left")
        home = F.get("homes", F.pmod(F.xxhash64("key"), F.size("homes").cast("long")).cast("int"))
        wish = F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(F.coalesce(home, "shard"))
        wishes = stored(voted.withColumn("linked", F.col("homes").isNotNull()).withColumn("wish", wish).drop("homes", "salt"), "shard-wishes")
        demand = np.zeros((shards, shards))
        for row in wishes.where("linked").groupBy("shard", "wish").agg(F.sum("size").alias("size")).collect():
            demand[row.shard, row.wish] = row.size
        loads = demand.sum(axis=1)
        np.fill_diagonal(demand, 0)
        allowed = quotas(demand, loads, room)
        placed = wishes.drop("wish")
        if not (demand * allowed).any():
            break
        table = placed.sparkSession.createDataFrame([(int(i), int(j), float(allowed[i, j])) for i, j in zip(*np.nonzero(demand))],
                                                    "shard int, wish int, allowed double")
        moves = _share("group", F.lit(step)) < F.coalesce("allowed", F.lit(0.0))
        placed = (wishes.join(F.broadcast(table), ["shard", "wish"], "left")
                  .withColumn("shard", F.when(moves, F.col("wish")).otherwise(F.col("shard"))).drop("wish", "allowed"))
    return placed


def _loads(placed: DataFrame, shards: int) -> np.ndarray:
    loads = np.zeros(shards)
    for row in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect():
        loads[row.shard] = row.size
    return loads


def fill(loads: np.ndarray, amount: float) -> np.ndarray:
    """How ``amount`` is dealt so that the lowest ``loads`` become level."""
    order = np.sort(loads)
    levels = (amount + np.cumsum(order)) / np.arange(1, len(order) + 1)
    return np.maximum(levels[np.flatnonzero(levels >= order)[-1]] - loads, 0)


def pour(loose: DataFrame, room: np.ndarray) -> DataFrame:
    """Deal documents to shards along their running total of bytes, as much to each as there is ``room``."""
    runs = max(1, -(-loose.count() // RUN_ROWS))
    cut = loose.withColumn("run", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(runs)))
    earlier = Window.partitionBy().orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy("run").agg(F.sum("size").alias("size")).select("run", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("run").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    ends = F.array(*map(F.lit, np.cumsum(room).tolist()))
    shard = F.least(F.size(F.filter(ends, lambda end: end <= F.col("middle"))), F.lit(len(room) - 1))
    return cut.join(before, "run").withColumn("middle", middle).withColumn("shard", shard).drop("run", "before", "middle")


def balanced_shards(items: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``items`` (``key``, ``group``, ``size`` and more) with the ``shard`` of each, in place of any column of that name.

    Rows of one ``group`` are linked; ``key`` should tell rows apart.
    """
    own = ["key", "group", "size"]
    others = [c for c in items.columns if c not in [*own, "shard"]]
    packed = items.select(*own, F.struct(*others or own).alias("others"))
    placed = stored(packed.withColumn("shard", F.pmod(F.xxhash64("key", F.lit(0)), F.lit(shards)).cast("int")), "shard-items")
    room = (placed.agg(F.sum("size")).first()[0] or 1) / shards
    placed = propagate(placed, shards, room, rounds)
    loads = _loads(placed.where("linked"), shards)
    given_up = F.get(F.array(*map(F.lit, (np.maximum(loads - room, 0) / np.maximum(loads, 1)).tolist())), F.col("shard"))
    placed = stored(placed.withColumn("loose", ~F.col("linked") | (_share("key", F.lit(-1)) < given_up)).drop("linked"), "shard-links")
    fixed, loose = placed.where("not loose").drop("loose"), placed.where("loose").drop("loose", "shard")
    loads = _loads(fixed, shards)
    heap, places = [(load, shard) for shard, load in enumerate(loads.tolist())], {}
    heapq.heapify(heap)
    for row in loose.orderBy(F.desc("size"), "key").limit(LONGEST).select("key", "size").collect():
        load, shard = heap[0]
        places.setdefault(row.key, shard)
        heapq.heapreplace(heap, (load + row.size, shard))
    table = placed.sparkSession.createDataFrame(list(places.items()), "key long, shard int")
    single = loose.join(F.broadcast(table), "key")
    rest = loose.join(F.broadcast(table), "key", "left_anti")
    loads = loads + _loads(single, shards)
    poured = pour(rest, fill(loads, rest.agg(F.sum("size")).first()[0] or 0))
    return fixed.unionByName(single).unionByName(poured).select(*own, *[f"others.{c}" for c in others], "shard")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of even bytes, equal texts together, with their places there."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"), F.xxhash64("doc_id", text).alias("key"))
    placed = number_rows(balanced_shards(docs), [F.asc("doc_id"), F.asc("key")], by=["shard"], pos="slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("slot") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
