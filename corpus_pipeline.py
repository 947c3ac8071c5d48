"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents the stage before kept and the folder of
the other tables.  Its result is written to the shared folder before the next stage reads it.
All stages but the last return the documents they keep, with their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstat.llm import decontamination, line_dedup, packing, quality_classifier, simhash
from flockstat.llm.common import discard, id_remainder, read_table, stored
from flockstat.llm.tokens import read_vocabulary, tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, root, "labels").where(id_remainder("doc_id", 5) != 0)
    score = quality_classifier.quality_score(quality_classifier.fit(docs, labels))
    scored = docs.select(F.struct(*docs.columns).alias("row"), score.alias("score"))
    return scored.where(F.col("score") >= quality_classifier.LEAST_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of all exact and near copies of each line."""
    return line_dedup.drop_repeated_lines(docs)


def row_key() -> Column:
    """Hash of a document's id and text: ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; missing ids come last."""
    groups = simhash.near_duplicates(docs.select(row_key().alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    ids = docs.select(row_key().alias("_key"), F.struct(F.col("doc_id").isNull(), "doc_id", row_key().alias("key")).alias("place"))
    first = groups.join(ids, "_key").groupBy("component_id").agg(F.min("place").alias("first")).select(F.col("first.key").alias("_key"))
    return docs.withColumn("_key", row_key()).join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = decontamination.benchmark_overlap(keyed, read_table(spark, root, "benchmark"))
    contaminated = found.where("contaminated").select(F.col("doc_id").alias("_key"))
    return docs.withColumn("_key", row_key()).join(contaminated, "_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, read_vocabulary(tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        last, docs = docs, stored(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
        discard(last)
    return docs
