"""Packing documents into fixed-size training sequences by vector best fit.

Documents become token ids plus an end id; longer ones than a sequence are cut.  A
bin (one sequence) has three capacities: tokens, documents and attention cost (the sum of
squared lengths).  Pieces are placed longest first.  Among the bins that can take a piece
under every capacity, the rule picks

* ``"norm"``: the one whose weighted residual vector is shortest afterwards, or
* ``"dot"``: the one whose residual vector has the largest weighted product with the piece.

Only (id, length) rows are shuffled, never texts.  They are dealt evenly at random into
groups of bounded size that are packed apart; a group leaves at most a few sequences
partly filled among thousands.

Null texts count as empty (the end id alone), repeated rows are packed as often as they
occur, an empty table gives no rows, and extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm.common import read_table, slices, stored
from flockstat.llm.tokens import encoder, read_vocabulary, tokenizer_file
from flockstat.session import ship_package

#: Pieces packed together in one task.
GROUP_PIECES = 32_768

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = PIECES + ", sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each capacity weighs in the choice of a bin."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        """The three limits; an absent one is set where it cannot bind."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


def place(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``lengths`` must be in descending order."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((3, 1024))
    names = np.empty(1024, np.int64)
    n_open = n_bins = 0
    smallest = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths):
        need = np.array([length, 1, float(length) ** 2])
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        chosen = -1
        if n_open:
            room = left[:, :n_open]
            fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= 1) & (room[2] >= need[2]))
            if len(fits):
                if capacity.rule == "dot":
                    chosen = fits[np.argmax((weights * need / limits**2) @ room[:, fits])]
                elif weights[1] == weights[2] == 0:
                    chosen = fits[np.argmin(room[0, fits])]
                else:
                    rest = (room[:, fits] - need[:, None]) / limits[:, None]
                    chosen = fits[np.argmin(weights @ rest**2)]
        if chosen < 0:
            if n_open == left.shape[1]:
                left = np.concatenate([left, np.empty_like(left)], axis=1)
                names = np.concatenate([names, np.empty_like(names)])
            chosen = n_open
            left[:, chosen], names[chosen] = limits, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i], offsets[i] = names[chosen], capacity.tokens - left[0, chosen]
        left[:, chosen] -= need
        if left[0, chosen] < smallest or left[1, chosen] < 1:  # full: the last open bin takes its place
            n_open -= 1
            left[:, chosen], names[chosen] = left[:, n_open], names[n_open]
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, tokens: int,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of each document: its place in the document, length and checksum."""
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ending = np.array([end_id], "<u4").tobytes()
        words = encoder(vocabulary)
        for batch, texts in slices(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(texts)):
                ids += ending
                for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[start:start + 4 * tokens]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: Capacity, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign stored ``pieces`` to sequences, adding ``sequence_id`` and ``offset``."""
    groups = max(1, -(-pieces.count() // group_pieces))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([f for f in frames if len(f)] or [pd.DataFrame()])
        if len(rows):
            rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
            bins, offsets = place(rows["length"].to_numpy(), capacity)
            base = int(rows["partition"].iloc[0]) << 40
            yield rows.drop(columns="partition").assign(sequence_id=bins + base, offset=offsets)

    dealt = pieces.repartition(groups, "doc_id", "piece").withColumn("partition", F.spark_partition_id())
    return dealt.mapInPandas(fill, PLACES)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize, cut and pack every document of ``docs`` (``doc_id``, ``text``)."""
    return pack(stored(cut_documents(docs, vocabulary, end_id, capacity.tokens), "pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in as few sequences of at most 4096 tokens as best fit finds."""
    return pack_documents(read_table(spark, root, "documents"), read_vocabulary(tokenizer_file("word_bpe_49k.json")))
