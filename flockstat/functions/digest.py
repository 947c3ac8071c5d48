"""Salted MD5 digests in the salt-plus-hash text format.

The format is kept for data compatibility only: MD5 with a 10-character salt is
not safe for real credentials.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALT_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def random_salt(seed: int | None = None) -> Column:
    """A random 10-character salt of 0-9, a-z and A-Z, drawn per row."""
    return F.randstr(F.lit(SALT_LENGTH), F.lit(seed)) if seed is not None else F.randstr(F.lit(SALT_LENGTH))


def salted_digest(value: Column | str, salt: Column | None = None, seed: int | None = None) -> Column:
    """``salt`` followed by the lower-case hex MD5 of the UTF-8 bytes of ``value + salt``.

    Without a ``salt`` column, a random salt is drawn per row (``seed`` makes
    the draw repeatable, also when a task is retried).
    """
    salt = random_salt(seed) if salt is None else salt
    return F.concat(salt, F.md5(F.concat(_col(value), salt)))


def verify_digest(value: Column | str, digest: Column | str) -> Column:
    """True when ``digest`` is the salted digest of ``value`` under its own first 10 characters."""
    digest = _col(digest)
    salt = F.substring(digest, 1, SALT_LENGTH)
    return F.coalesce(digest == F.concat(salt, F.md5(F.concat(_col(value), salt))), F.lit(False))
