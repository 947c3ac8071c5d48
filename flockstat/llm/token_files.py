"""Token ids in compact files: Simple-8b words with per-block offsets.

A 64-bit word holds a 4-bit selector and 60 bits of payload; the selector says how many
ids of which width share the payload.  An id too wide for 60 bits is an escape: its word
names a place in the block's own list of full 64-bit values.  So every word can be decoded
on its own and a block is decoded with array operations.

A file is Parquet, which any shared store can hold and whose commit makes retried tasks
safe.  Each row is one block: whole documents in ascending ``doc_id`` order, with the place
of each document's first id in the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, slices
from flockstat.llm.tokens import encoder, read_vocabulary, tokenizer_file
from flockstat.session import new_workspace, ship_package

#: Ids per word and bits per id of selectors 0 to 13; selector 15 marks an escape.
MODES = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
ESCAPE = 15

#: A block is closed once it holds this many ids.
BLOCK_IDS = 65_536

BLOCKS = "part int, block int, first long, n_ids long, doc_ids array<long>, offsets array<long>, words binary, escapes binary"


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Pack unsigned 64-bit ``values``; returns the words and the escaped values."""
    n = len(values)
    values = values.astype(np.uint64)
    wide = values >> np.uint64(60) != 0
    escapes = values[wide]
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    mode = np.zeros(n, np.int8)
    for selector, (count, bits) in enumerate(MODES[1:], 1):
        # Whether this and the next ids, up to ``count``, are narrow enough; past the end all are.
        fits, held = padded < np.uint64(1 << bits), 1
        while held < count:
            step = min(held, count - held)
            fits = fits[:-step] & fits[step:]
            held += step
        fits = fits[:n]
        if not fits.any():
            break
        mode[fits] = selector
    mode[wide] = ESCAPE
    steps = np.array([*(count for count, _ in MODES), 1, 1])[mode].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    mode = mode[starts]
    words = mode.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(MODES):
        own = np.flatnonzero(mode == selector)
        for k in range(count if len(own) else 0):
            words[own] |= padded[starts[own] + k] << np.uint64(k * bits)
    words[mode == ESCAPE] |= np.arange(len(escapes), dtype=np.uint64)
    return words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()


def decode(words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The ``n`` values of a block."""
    packed, escaped = np.frombuffer(words, "<u8"), np.frombuffer(escapes, "<u8")
    mode = (packed >> np.uint64(60)).astype(np.int64)
    counts = np.array([*(count for count, _ in MODES), 1, 1])[mode]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector, (count, bits) in enumerate(MODES):
        own = np.flatnonzero(mode == selector)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(own) else 0):
            values[starts[own] + k] = packed[own] >> np.uint64(k * bits) & mask
    own = np.flatnonzero(mode == ESCAPE)
    if len(own):
        values[starts[own]] = escaped[(packed[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values[:n]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the ids to ``path``.

    Null texts count as empty; each document ends with ``end_id``.  Documents with equal
    ``doc_id`` are all written, ordered by their text.
    """
    ship_package(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], "<u4").tobytes()
        encode_texts = encoder(vocabulary).encode
        state = {"part": 0, "block": 0, "first": 0}
        doc_ids: list[int] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            sizes = [len(ids) // 4 for ids in held]
            n = sum(sizes)
            words, escapes = encode(np.frombuffer(b"".join(held), "<u4"))
            row = state | {"n_ids": n, "doc_ids": list(doc_ids), "offsets": np.cumsum([0, *sizes[:-1]]).tolist(), "words": words, "escapes": escapes}
            state["block"], state["first"] = state["block"] + 1, state["first"] + n
            doc_ids.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=block_schema)

        size = 0
        for batch, texts in slices(batches, "text"):
            state["part"] = batch.column("part")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(texts)):
                doc_ids.append(doc_id)
                held.append(ids + ending)
                size += len(ids) // 4 + 1
                if size >= block_ids:
                    yield close()
                    size = 0
        if held:
            yield close()

    block_schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: where its ids start in the whole, how many, and their checksum."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One number per written part: the ids before it.
    totals = sorted((row.part, row.total) for row in blocks.groupBy("part").agg(F.sum("n_ids").alias("total")).collect())
    before, total = {}, 0
    for part, size in totals:
        before[part], total = total, total + size

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(row["words"], row["escapes"], row["n_ids"]).astype("<u4").tobytes()
                offsets = [*row["offsets"], row["n_ids"]]
                base = before[row["part"]] + row["first"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([base + at for at in offsets[:-1]], pa.int64()),
                    pa.array([end - at for at, end in zip(offsets, offsets[1:])], pa.int64()),
                    pa.array([zlib.crc32(ids[4 * at:4 * end]) for at, end in zip(offsets, offsets[1:])], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(spark)
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to files and describe each document as read back."""
    path = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), read_vocabulary(tokenizer_file("byte_bpe_50k.json")), 2, path)
    return read_token_files(spark, path)
