"""Account jobs: sign-ins, digests, duplicate handles and lookups by handle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockstat.operators import accounts as A
from flockstat.session import use_utc
from flockstat.sources.tables import scan_table


def _users(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return scan_table(spark, root, "users")


def login_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every sign-in attempt labelled OK, Username not found! or Invalid password!."""
    attempts = scan_table(spark, root, "login_attempts").select("attempt_id", "username", "password")
    return A.classify_logins(attempts, _users(spark, root))


def password_digests(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    """Stored plaintext passwords rewritten as salted digests (random salt per row)."""
    return A.password_digests(_users(spark, root), seed=seed)


def digest_verification(spark: SparkSession, root: str, seed: int | None = None) -> DataFrame:
    """Sign-in attempts checked against freshly salted digests of the stored passwords."""
    attempts = scan_table(spark, root, "login_attempts").select("attempt_id", "username", "password")
    return A.verify_attempts(attempts, A.password_digests(_users(spark, root), seed=seed))


def duplicate_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Handles registered more than once: username, rows."""
    return A.duplicate_handles(_users(spark, root))


def users_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Stored accounts named by the targets of the page requests."""
    requests = scan_table(spark, root, "page_requests").select("target")
    return A.users_named(_users(spark, root), requests, "target")


LOGIN_OUTCOMES_SQL = """
SELECT a.attempt_id, a.username,
       CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.username = a.username) THEN 'Username not found!'
            WHEN EXISTS (SELECT 1 FROM users u WHERE u.username = a.username AND u.password = a.password) THEN 'OK'
            ELSE 'Invalid password!' END AS status
FROM login_attempts a"""

DIGEST_VERIFICATION_SQL = """
SELECT a.attempt_id,
       EXISTS (SELECT 1 FROM users u WHERE u.username = a.username AND u.password = a.password) AS verified
FROM login_attempts a"""

DUPLICATE_USERNAMES_SQL = """
SELECT username, count(*) AS "rows" FROM users GROUP BY username HAVING count(*) >= 2"""

USERS_BY_NAME_SQL = """
SELECT * FROM users u WHERE u.username IN (SELECT target FROM page_requests WHERE target IS NOT NULL)"""
