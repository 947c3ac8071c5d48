"""Applying follow and unfollow commands as they arrive.

Accounts are cut into parts by a hash of their handle, and a batch rewrites only the parts of accounts it
names.  Commands may arrive out of ``seq`` order and copies may arrive late, so batches cannot simply be applied one
after another.  Each command is kept with both of its accounts' parts instead, and a part is computed anew from the
starting users and all its commands so far.  Per (actor, target) pair, the last unfollow and the follows after it
are all that counts, so the commands kept do not grow with repeats.

A batch that is repeated after a stop writes the same commands and parts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flockstat import schemas
from flockstat.operators import follows as FO
from flockstat.operators.graph import edge_exists
from flockstat.sources.parts import PartLog, PartTable

PARTS = 64

_COMMANDS = "seq long, op string, actor string, target string, has_edge boolean"
_USERS = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.USERS)


def compact_commands(commands: DataFrame) -> DataFrame:
    """Per pair, keep only the last unfollow and the follows after it (copies dropped)."""
    cmds = commands.dropDuplicates(["seq"])
    last = cmds.where(F.col("op") == "unfollow").groupBy("actor", "target").agg(F.max("seq").alias("__u"))
    joined = cmds.join(last, ["actor", "target"], "left")
    keep = (F.col("__u").isNull() & (F.col("op") == "follow")) | (F.col("seq") > F.col("__u")) | (
        (F.col("op") == "unfollow") & (F.col("seq") == F.col("__u")))
    return joined.where(keep).select(*commands.columns)


class LiveUsers:
    """The users table under ``folder``, which starts as ``base_users`` and follows the commands."""

    def __init__(self, base_users: DataFrame, folder: str, parts: int = PARTS):
        spark = base_users.sparkSession
        self.part_count = parts
        self.start, self.now = PartTable(spark, f"{folder}/start", _USERS), PartTable(spark, f"{folder}/changed", _USERS)
        self.commands = PartLog(spark, f"{folder}/commands", _COMMANDS, compact_commands)
        if not self.start.written():
            cut = base_users.select(*schemas.USERS.fieldNames()).withColumn("part", self.part("username"))
            self.start.replace(cut.repartition("part"))

    def part(self, handle: str) -> Column:
        return F.pmod(F.xxhash64(handle), F.lit(self.part_count))

    def update(self, commands: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of commands."""
        own = FO.clean_commands(commands).withColumn("parts", F.array_distinct(F.array(self.part("actor"), self.part("target"))))
        parts = [row.part for row in own.select(F.explode("parts").alias("part")).distinct().collect()]
        if not parts:
            return
        known = edge_exists(own.select("actor", "target").distinct(), self.start.read(parts), "actor", "target")
        rows = own.join(known.select("actor", "target", "has_edge"), ["actor", "target"])
        rows = rows.select("seq", "op", "actor", "target", "has_edge", F.explode("parts").alias("part"))
        self.commands.add(rows.repartition("part", F.pmod(F.xxhash64("seq"), F.lit(2))), parts, batch_id)
        removed, appended = FO.pair_effects(None, self.commands.read(parts))
        changed = FO.apply_effects(self.start.read(parts), removed, appended)
        self.now.replace(changed.withColumn("part", self.part("username")).repartition("part"))

    def read(self) -> DataFrame:
        """All accounts as they are after the last batch."""
        changed = set(self.now.parts())
        return self.now.read().unionByName(self.start.read(set(self.start.parts()) - changed))


def start_follow_stream(commands: DataFrame, users: LiveUsers, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``users`` current with the commands of the stream."""
    return (commands.writeStream.foreachBatch(users.update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())
