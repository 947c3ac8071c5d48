"""Strict parsing of JSON-lines bulk files.

A line is valid when, ignoring surrounding white space (space, tab, CR, LF),
it is exactly one JSON object whose listed fields have the listed kind or are
null; unknown fields are ignored and missing ones are null.  Blank lines are
skipped; every other line is malformed (a byte-order mark, a top-level array,
two objects on one line, ``null``, truncated JSON, a field of another type).

Nearly every valid line is read by built-in functions.  Spark's JSON functions stop after
the first value of a text, so a line must parse both inside brackets and as the value of
a field: no line with anything after its object does.  They also refuse some valid lines
(very long numbers, deep nesting, repeated keys) and take half a surrogate pair, so the lines they
refuse, and those with surrogate escapes, go to Python's strict ``json`` module.
"""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status of a line after parsing.
OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"

# Fields of each bulk file and their kind: a string, or an array of strings.
USER_FIELDS = {"username": "string", "name": "string", "followers": "strings", "following": "strings"}
TWEET_FIELDS = {"created_at": "string", "text": "string", "username": "string"}

_SPACE = " \t\r\n"


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _encodable(s: str) -> bool:
    try:
        s.encode("utf-8")
        return True
    except UnicodeEncodeError:
        return False


def _check(value, kind: str) -> bool:
    if value is None:
        return True
    if kind == "string":
        return isinstance(value, str) and _encodable(value)
    return isinstance(value, list) and all(isinstance(x, str) and _encodable(x) for x in value)


def parse_line(line: str | None, fields: dict[str, str]) -> dict:
    """Status and field values of one line (plain Python, also used by tests)."""
    empty = {name: None for name in fields}
    if line is None or not line.strip(_SPACE):
        return {"status": BLANK, **empty}
    try:
        # No field is a number, so numbers of any length are accepted and their value ignored.
        obj = json.loads(line.strip(_SPACE), parse_constant=_reject_constant, parse_int=len)
    except (ValueError, RecursionError):  # nested too deeply to read
        return {"status": MALFORMED, **empty}
    if not isinstance(obj, dict) or not all(_check(obj.get(n), k) for n, k in fields.items()):
        return {"status": MALFORMED, **empty}
    return {"status": OK, **{n: obj.get(n) for n in fields}}


def parsed_schema(fields: dict[str, str]) -> T.StructType:
    kinds = {"string": T.StringType(), "strings": T.ArrayType(T.StringType())}
    return T.StructType([T.StructField("status", T.StringType())]
                        + [T.StructField(n, kinds[k]) for n, k in fields.items()])


def line_parser(fields: dict[str, str]):
    """A pandas UDF ``line -> struct<status, fields...>`` for the given field kinds."""
    schema = parsed_schema(fields)

    @F.pandas_udf(schema)
    def parse(lines: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse_line(x, fields) for x in lines], columns=schema.fieldNames())

    return parse


def _read_by_spark(lines: DataFrame, fields: dict[str, str], line: str) -> DataFrame:
    """Add ``__read``, the struct of status and fields, null where the line needs the strict parser."""
    trimmed = F.btrim(F.col(line), F.lit(_SPACE))
    plain = trimmed.startswith("{") & ~F.col(line).rlike(r"\\u[dD][89a-fA-F]")
    alone = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]"))).isNotNull()
    value = F.try_parse_json(F.concat(F.lit('{"v":'), trimmed, F.lit("}")))
    parsed = lines.withColumn("__value", F.when(plain & alone, value))
    checks, values = [F.col("__value").isNotNull()], []
    for name, kind in fields.items():
        path = f"$.v.{name}"
        found = F.coalesce(F.schema_of_variant(F.try_variant_get("__value", path, "variant")), F.lit("VOID"))
        if kind == "string":
            got = F.try_variant_get("__value", path, "string")
            checks.append(found.isin("STRING", "VOID"))
        else:
            got = F.try_variant_get("__value", path, "array<string>")
            checks.append(found.isin("ARRAY<STRING>", "ARRAY<VOID>", "VOID") & F.coalesce(F.forall(got, lambda x: x.isNotNull()), F.lit(True)))
        values.append(got.alias(name))
    read = F.when(reduce(Column.__and__, checks), F.struct(F.lit(OK).alias("status"), *values))
    return parsed.withColumn("__read", read).drop("__value")


def parse_lines(lines: DataFrame, fields: dict[str, str], line: str = "line") -> DataFrame:
    """Add ``status`` (ok, blank, malformed) and the parsed fields to each line row."""
    from flockstat.session import ship_package

    ship_package(lines.sparkSession)
    read = _read_by_spark(lines, fields, line)
    strict = line_parser(fields)(F.when(F.col("__read").isNull(), F.col(line)))
    parsed = read.withColumn("__strict", strict).withColumn("__parsed", F.coalesce("__read", "__strict"))
    return parsed.select(*lines.columns, *[F.col(f"__parsed.{n}").alias(n) for n in ["status", *fields]])


def status_is(status: str) -> Column:
    return F.col("status") == status


def read_json_lines(spark, path: str) -> DataFrame:
    """Read JSON-lines files as ``line_id, line``, one row per line, ids in file order.

    Lines are read as plain text (so a line holding a top-level array stays
    one row) and numbered by (file, position) with ``number_rows``, which
    keeps the numbering distributed and stable; the first line of the first
    file gets id 0.
    """
    from flockstat.operators.ordering import number_rows

    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"))
    numbered = number_rows(raw, [F.asc("__file"), F.asc("__block"), F.asc("__seq")], pos="__pos")
    return numbered.select((F.col("__pos") - 1).alias("line_id"), "line")
