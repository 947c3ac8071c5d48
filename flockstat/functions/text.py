"""Text expressions: space tokens, hashtags and the posting form's length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_of(text: Column | str) -> Column:
    """Array of the pieces of ``text`` split on U+0020 only, empty pieces dropped.

    Tabs, newlines and other spaces stay inside tokens.  Null text gives null,
    which explodes to no rows.
    """
    return F.filter(F.split(_col(text), " "), lambda t: t != "")


def hashtags_of(text: Column | str) -> Column:
    """Array of the tokens of ``text`` that start with ``#``, kept exactly.

    ``#a``, ``#A`` and ``#a,`` are different tags, a lone ``#`` is a tag, and
    ``x#y`` or a full-width ``＃`` is not.  Repeats are kept.
    """
    return F.filter(tokens_of(text), lambda t: t.startswith("#"))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units, as a browser counts it; null text is 0.

    A character outside the Basic Multilingual Plane counts 2.
    """
    units = F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2
    return F.coalesce(units.cast("int"), F.lit(0))
