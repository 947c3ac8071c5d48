"""Opening the input tables of a folder.

A folder ``root`` holds one Parquet table per name, ``<root>/<name>.parquet``.
Tables are read with their declared schema, so nothing is inferred and columns
the job does not use are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstat import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open stored table ``name`` of ``root`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))
