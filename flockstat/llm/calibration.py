"""Isotonic calibration from binned scores, so that its input has the same size for any data."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

BINS = 256


def bin_of(scores: np.ndarray) -> np.ndarray:
    """Bin of each score; scores outside 0 to 1 fall into the outermost bins."""
    return np.clip((np.nan_to_num(scores) * BINS).astype(np.int64), 0, BINS - 1)


def isotonic(bins: Iterable[tuple[int, float, float]]) -> np.ndarray:
    """Share of positives per bin, made to rise with the bin by pooling adjacent violators.

    ``bins`` has bin, rows and positive rows, one entry at most per bin.  Empty bins are
    interpolated; without any rows every score is 0.5.
    """
    pools: list[list[float]] = []  # rows, positives, sum of bins times rows
    for place, rows, positives in sorted(bins):
        pools.append([rows, positives, place * rows])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.full(BINS, 0.5)
    return np.interp(np.arange(BINS), [p[2] / p[0] for p in pools], [p[1] / p[0] for p in pools])
