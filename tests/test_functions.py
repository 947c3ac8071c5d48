"""Golden cases of the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from flockstat.functions import (
    display_time,
    format_created_at,
    hashtags_of,
    parse_created_at,
    salted_digest,
    signup_date_text,
    tokens_of,
    utf16_length,
    verify_digest,
)
from flockstat.operators import hashtags as H


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


def test_tokens_and_hashtags(spark):
    text = "#a  #A #a, # x#y a\n#b #c\n#d #a "
    assert _one(spark, tokens_of("v"), text) == ["#a", "#A", "#a,", "#", "x#y", "a\n#b", "#c\n#d", "#a"]
    assert _one(spark, hashtags_of("v"), text) == ["#a", "#A", "#a,", "#", "#c\n#d", "#a"]
    assert _one(spark, hashtags_of("v"), "＃y\t#z") == []
    assert _one(spark, tokens_of("v"), None) is None


def test_tag_positions_count_non_empty_pieces(spark):
    df = spark.createDataFrame([(1, "  a #x  #y ")], "offset long, text string")
    rows = H.tag_occurrences(df, keep=["offset"]).collect()
    assert [(r.pos, r.tag) for r in rows] == [(2, "#x"), (3, "#y")]


def test_post_length(spark):
    cases = {"": 0, "a" * 140: 140, "a" * 141: 141, "\U0001F600" * 71: 142, None: 0, "   ": 3}
    for text, units in cases.items():
        assert _one(spark, utf16_length("v"), text) == units


def test_created_at_forms(spark):
    utc = dt.datetime(2014, 11, 19, 9, 0)
    assert _one(spark, parse_created_at("v"), "Wed Nov 19 10:00:00 +01:00 2014") == utc
    assert _one(spark, parse_created_at("v"), "Wed Nov 19 10:00:00 +0100 2014") == utc
    assert _one(spark, parse_created_at("v"), "Mon Nov 19 10:00:00 +0100 2014") == utc
    assert _one(spark, parse_created_at("v"), "2024-03-14T13:00:29.123Z") == dt.datetime(2024, 3, 14, 13, 0, 29, 123000)
    assert _one(spark, parse_created_at("v"), "2024-03-14T18:30:29+05:30") == dt.datetime(2024, 3, 14, 13, 0, 29)
    for bad in ["junk", "", None, "Wed Feb 30 10:00:00 +01:00 2014", "Wed Nov 19 25:00:00 +01:00 2014",
                "Wed Nov 19 10:00:00 +01:00 2014\n", "2024-03-14 13:00:29", "Xyz Nov 19 10:00:00 +01:00 2014"]:
        assert _one(spark, parse_created_at("v"), bad) is None, bad


def test_time_texts(spark):
    ts = dt.datetime(2014, 11, 2, 15, 4, 5)
    schema = "v timestamp"
    assert _one(spark, format_created_at("v"), ts, schema) == "Sun Nov 02 15:04:05 +00:00 2014"
    assert _one(spark, display_time("v"), ts, schema) == "Sun Nov 02 2014 15:04:05 GMT+0000 (UTC)"
    assert _one(spark, display_time("v"), None, schema) == "Invalid Date"
    assert _one(spark, signup_date_text("v"), ts, schema) == "November 2nd 2014, 3:04:05 pm"
    assert _one(spark, signup_date_text("v"), dt.datetime(2014, 1, 1, 0, 0, 1), schema) == "January 1st 2014, 12:00:01 am"
    assert _one(spark, signup_date_text("v"), dt.datetime(2014, 1, 1, 12, 0, 1), schema) == "January 1st 2014, 12:00:01 pm"
    suffixes = {1: "st", 2: "nd", 3: "rd", 4: "th", 11: "th", 12: "th", 13: "th", 21: "st", 22: "nd", 23: "rd", 31: "st"}
    for day, suffix in suffixes.items():
        text = _one(spark, signup_date_text("v"), dt.datetime(2014, 1, day, 10), schema)
        assert text.startswith(f"January {day}{suffix} ")


def test_round_trip_of_created_at(spark):
    df = spark.range(0, 2000).select(F.timestamp_seconds(F.lit(1_400_000_000) + F.col("id") * 86_399).alias("t"))
    back = df.select((parse_created_at(format_created_at("t")) == F.col("t")).alias("ok"))
    assert back.where(~F.col("ok")).count() == 0


def test_salted_digest(spark):
    assert _one(spark, salted_digest(F.col("v"), F.lit("0123456789")), "alice123") == \
        "01234567899a3b8df3c448fc8ea7323b8b3c017884"
    df = spark.createDataFrame([(f"pw{i}",) for i in range(50)], "v string")
    d = df.select("v", salted_digest(F.col("v"), seed=7).alias("d"))
    rows = d.select(F.length("d").alias("n"), verify_digest(F.col("v"), F.col("d")).alias("ok"),
                    verify_digest(F.concat("v", F.lit("x")), F.col("d")).alias("bad")).collect()
    assert all(r.n == 42 and r.ok and not r.bad for r in rows)
    assert all(c.isalnum() for r in d.collect() for c in r.d[:10])
