"""Accounts: sign-in checks, default fields, registration and digests.

Handles compare exactly (case, spaces and accents matter).  A handle may have
several ``users`` rows; checks of the form "some row of that handle" join on
de-duplicated key sets, so a handle with many rows never multiplies the
requests it is joined with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockstat.functions.digest import salted_digest, verify_digest
from flockstat.functions.times import signup_date_text

# Sign-in outcomes, worded as the sign-in page shows them.
STATUS_OK = "OK"
STATUS_UNKNOWN = "Username not found!"
STATUS_BAD_PASSWORD = "Invalid password!"
# Registration outcomes of a candidate account.
ADDED = "added"
TAKEN = "username-taken"


def known_handles(users: DataFrame) -> DataFrame:
    """Distinct non-null handles that have at least one ``users`` row."""
    return users.where(F.col("username").isNotNull()).select("username").distinct()


def classify_logins(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Label each attempt ``OK``, ``Username not found!`` or ``Invalid password!``.

    OK needs the attempted password to equal the stored password of some row
    of that handle; a null on either side never matches.
    """
    creds = (users.where(F.col("username").isNotNull() & F.col("password").isNotNull())
             .select("username", "password").distinct().withColumn("__ok", F.lit(True)))
    found = known_handles(users).withColumn("__known", F.lit(True))
    joined = attempts.join(found, "username", "left").join(creds, ["username", "password"], "left")
    status = (F.when(F.col("__known").isNull(), F.lit(STATUS_UNKNOWN))
              .when(F.col("__ok").isNotNull(), F.lit(STATUS_OK))
              .otherwise(F.lit(STATUS_BAD_PASSWORD)))
    return joined.select("attempt_id", "username", status.alias("status"))


def default_password(username) -> F.Column:
    """The handle followed by ``123``; a missing handle reads ``undefined``."""
    return F.concat(F.coalesce(username, F.lit("undefined")), F.lit("123"))


def account_defaults(accounts: DataFrame, now: dt.datetime) -> DataFrame:
    """Add ``password`` (handle + ``123``) and ``date`` (``now`` as sign-up text)."""
    return (accounts.withColumn("password", default_password(F.col("username")))
            .withColumn("date", signup_date_text(F.lit(now).cast("timestamp"))))


def first_claims(candidates: DataFrame, order: str = "line_id") -> DataFrame:
    """For each handle (nulls as one handle), the lowest ``order`` value claiming it.

    A partial aggregate, so a handle repeated on many lines costs one row per
    map task before the shuffle.
    """
    return candidates.groupBy("username").agg(F.min(order).alias("__first"))


def registration_status(candidates: DataFrame, users: DataFrame, order: str = "line_id") -> DataFrame:
    """Mark each candidate ``added`` or ``username-taken``.

    Taken when ``users`` already holds the handle (a null handle is taken when
    ``users`` holds a null handle) or a candidate with a lower ``order`` claims
    it.  Joins run on unique keys only, so a repeated handle causes no skew.
    """
    existing = users.select("username").distinct().withColumn("__exists", F.lit(True))
    firsts = first_claims(candidates, order)
    winners = (firsts.join(existing, firsts["username"].eqNullSafe(existing["username"]), "left")
               .where(existing["__exists"].isNull())
               .select(firsts["username"].alias("__u"), F.col("__first")))
    joined = candidates.join(
        winners,
        candidates["username"].eqNullSafe(winners["__u"]) & (candidates[order] == winners["__first"]),
        "left")
    status = F.when(F.col("__first").isNotNull(), F.lit(ADDED)).otherwise(F.lit(TAKEN))
    return joined.select(*candidates.columns, status.alias("status"))


def password_digests(users: DataFrame, salt: F.Column | None = None, seed: int | None = None) -> DataFrame:
    """Salted MD5 digest of every non-null stored password: ``username, digest``."""
    return (users.where(F.col("password").isNotNull())
            .select("username", salted_digest(F.col("password"), salt, seed).alias("digest")))


def verify_attempts(attempts: DataFrame, digests: DataFrame) -> DataFrame:
    """``attempt_id, verified``: true when some digest of the handle matches the password.

    Each attempt is checked against every digest of its handle (salts differ,
    so digests cannot be pre-matched); AQE splits a skewed handle.
    """
    d = digests.where(F.col("username").isNotNull()).select(
        F.col("username").alias("__u"), F.col("digest"))
    joined = attempts.join(d, attempts["username"] == d["__u"], "left")
    ok = F.when(F.col("digest").isNull(), F.lit(False)).otherwise(verify_digest(F.col("password"), F.col("digest")))
    return joined.groupBy("attempt_id").agg(F.max(ok).alias("verified"))


def duplicate_handles(users: DataFrame) -> DataFrame:
    """Handles held by two or more rows (all null handles form one group)."""
    return (users.groupBy("username").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def users_named(users: DataFrame, handles: DataFrame, key: str = "target") -> DataFrame:
    """``users`` rows whose handle is one of the non-null ``key`` values, each row once."""
    keys = handles.where(F.col(key).isNotNull()).select(F.col(key).alias("username")).distinct()
    return users.join(keys, "username", "left_semi")
