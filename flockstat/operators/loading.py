"""Bulk loads of the account and tweet JSON-lines files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.functions.times import parse_created_at
from flockstat.operators.accounts import account_defaults, first_claims
from flockstat.sources.jsonlines import MALFORMED, OK, TWEET_FIELDS, USER_FIELDS, parse_lines, status_is


def _empty_if_null(c: str):
    return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)


def parsed_user_lines(lines: DataFrame) -> DataFrame:
    """Account file lines with their status and parsed fields."""
    return parse_lines(lines.select("line_id", "line"), USER_FIELDS)


def parsed_tweet_lines(lines: DataFrame) -> DataFrame:
    """Tweet file lines with their status and parsed fields."""
    return parse_lines(lines.select("line_id", "line"), TWEET_FIELDS)


def malformed(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, unchanged: ``line_id, line``."""
    return parsed.where(status_is(MALFORMED)).select("line_id", "line")


def valid_accounts(parsed: DataFrame) -> DataFrame:
    """Valid account lines: ``line_id, username, name, following, followers`` (null lists empty)."""
    return parsed.where(status_is(OK)).select(
        "line_id", "username", "name", _empty_if_null("following"), _empty_if_null("followers"))


def register_fresh(accounts: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Register valid lines into an empty table: ``(kept users rows, username-taken lines)``.

    The first line (lowest ``line_id``) of each handle wins; null handles count
    as one handle.  The winner is found with a partial aggregate and joined
    back on ``(handle, line_id)``, a unique key, so repeats cause no skew.
    """
    firsts = first_claims(accounts).withColumnRenamed("username", "__u")
    cond = accounts["username"].eqNullSafe(firsts["__u"]) & (accounts["line_id"] == firsts["__first"])
    marked = accounts.join(firsts, cond, "left")
    kept = account_defaults(marked.where(F.col("__first").isNotNull()), now).select(
        "username", "name", "following", "followers", "password", "date")
    taken = marked.where(F.col("__first").isNull()).select("line_id", "username")
    return kept, taken


def tweets_from_lines(parsed: DataFrame) -> DataFrame:
    """Stored tweet rows from valid lines: new id from the line id, name null, parsed time."""
    return parsed.where(status_is(OK)).select(
        F.col("line_id").alias("tweet_id"), "username", F.lit(None).cast("string").alias("name"), "text",
        "created_at", parse_created_at("created_at").alias("created_ts"))


def line_counts(parsed: DataFrame) -> DataFrame:
    """One row of counts per status (ok, blank, malformed)."""
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))

