"""Parsing of the interval strings jobs take as parameters ("10 minutes")."""

from __future__ import annotations

import re

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_us(text: str) -> int:
    """Microseconds in an interval such as ``"10 minutes"`` or ``"1 second"``."""
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", text.strip().lower())
    if not parts:
        raise ValueError(f"not an interval: {text!r}")
    for amount, unit in parts:
        if unit not in _UNITS_US:
            raise ValueError(f"unknown interval unit in {text!r}")
        total += int(amount) * _UNITS_US[unit]
    return total
