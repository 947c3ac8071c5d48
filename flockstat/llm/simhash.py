"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints of up to ``radius`` differing bits agree in at least one of ``radius + 1``
equal slices.  Every distinct fingerprint is therefore sent to one shard per slice value, and
each shard is searched by a BK-tree: children hang on integer edges, their Hamming distance to
the parent, and a search follows only edges within the radius of its own distance.  A shard
with too many fingerprints is split into several trees, each of which is sent all of the
shard's queries.  So every link is found, however many copies a text has: exact copies
share one fingerprint, and a shard reports one link per merge, not all pairs.

Trees meet their queries by a shuffle, because no one machine may hold all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, slices, stored, whole_groups
from flockstat.llm.components import components
from flockstat.session import ship_package

#: Words per shingle and greatest number of differing bits of linked fingerprints.
SHINGLE_WORDS, RADIUS = 3, 3

#: Fingerprints in one BK-tree.
TREE_NODES = 16_384


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 without words."""
    from xxhash import xxh64_intdigest

    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    counts, n = np.zeros(64, np.int64), max(1, len(found) - words + 1)
    for first in range(0, n, 65_536):
        last = min(n, first + 65_536)
        hashes = np.array([xxh64_intdigest(joined[start:end], 42)
                           for start, end in zip(starts[first:last], ends[min(words, len(found)) - 1 + first:].tolist())], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([fingerprint(text, words) for text in texts], pa.int64())],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def tree_links(values: np.ndarray, in_tree: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all of ``values`` within ``radius`` bits of a tree member.

    Builds the BK-tree of the members level by level and sends all queries down
    together.  Returns index pairs, one per merge of two groups.
    """
    group, links = np.arange(len(values)), []
    waiting = [(np.flatnonzero(in_tree), np.arange(len(values)))]
    while waiting:
        members, queries = waiting.pop()
        parent, rest = members[0], members[1:]
        distance = np.bitwise_count(values[queries] ^ values[parent]).astype(np.int64)
        near = queries[distance <= radius]
        for other in np.unique(group[near[group[near] != group[parent]]]):
            links.append((int(parent), int(other)))
            group[group == other] = group[parent]
        if len(rest):
            edges = np.bitwise_count(values[rest] ^ values[parent]).astype(np.int64)
            for edge in np.unique(edges):
                reached = queries[np.abs(distance - edge) <= radius]
                if len(reached):
                    waiting.append((rest[edges == edge], reached))
    return links


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links between the rows of ``nodes`` (``node``, distinct ``fingerprint``) that connect all near ones."""
    ship_package(nodes.sparkSession)
    bits = -(-64 // (radius + 1))
    sliced = nodes.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("slice"), F.shiftrightunsigned("fingerprint", i * bits).bitwiseAND(F.lit((1 << bits) - 1)).alias("value"))
        for i in range(radius + 1)])).alias("key")).select("node", "fingerprint", "key.*")
    crowded = (sliced.groupBy("slice", "value").agg(F.count("*").alias("n")).where(F.col("n") > 1)
               .select("slice", "value", F.ceil(F.col("n") / tree_nodes).cast("int").alias("trees")))
    dealt = (sliced.join(crowded, ["slice", "value"])
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
             .withColumn("in_tree", F.pmod(F.xxhash64("fingerprint"), F.col("trees")) == F.col("tree")))
    keys = ["slice", "value", "tree"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            starts = np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1))
            values, node, member = frame["fingerprint"].to_numpy(), frame["node"].to_numpy(), frame["in_tree"].to_numpy()
            found = []
            for start, end in zip(starts, [*starts[1:], len(frame)]):
                if member[start:end].any():
                    found += [(node[start + a], node[start + b]) for a, b in tree_links(values[start:end], member[start:end], radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest linked ``doc_id``, of every row.

    Texts without words, null ones included, have fingerprint zero and link like any
    other.  Repeated rows get the same component; extra columns are ignored.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    roots = components(fingerprint_links(nodes, radius))
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
