"""Rank correlations of one series, for all its pairs of variables at once, in O(n log n).

These run inside a task. Arrays have one row for each pair of variables and one column for each day.
Ranks count from 0, and a day that the pair doesn't use has the rank `days`, beyond all others.
"""

import numpy as np


def paired_ranks(
    values: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The ranks of variables `i` and `j` on the days that have both (missing is NaN), and their number."""
    ranks = np.stack(
        [np.searchsorted(np.sort(variable), variable) for variable in values]
    )
    used = ~np.isnan(values[i]) & ~np.isnan(values[j])
    days = values.shape[1]
    return (
        np.where(used, ranks[i], days),
        np.where(used, ranks[j], days),
        used.sum(axis=1),
    )


def spearman(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pearson's correlation of the mid-ranks among each pair's own days."""
    dx = _centred_mid_ranks(x)
    dy = _centred_mid_ranks(y)
    return _normalise_covariance(
        (dx * dy).sum(axis=1), (dx * dx).sum(axis=1), (dy * dy).sum(axis=1)
    )


def kendall(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Tau-b by Knight's method (1966): once sorted by x, the discordant pairs are the inversions of y."""
    days = x.shape[1]
    n = (x < days).sum(axis=1)
    points = np.sort(x * (days + 1) + y, axis=1)
    total = n * (n - 1) // 2
    differ_x = total - _count_tied_pairs(points // (days + 1), n)
    differ_y = total - _count_tied_pairs(np.sort(y, axis=1), n)
    differ_both = differ_x + differ_y - total + _count_tied_pairs(points, n)
    return _normalise_covariance(
        differ_both - 2 * count_inversions(points % (days + 1)), differ_x, differ_y
    )


def _normalise_covariance(
    product: np.ndarray, spread_x: np.ndarray, spread_y: np.ndarray
) -> np.ndarray:
    scale = np.sqrt(spread_x.astype(float) * spread_y)
    return np.divide(product, scale, out=np.full(len(scale), np.nan), where=scale > 0)


def _centred_mid_ranks(ranks: np.ndarray) -> np.ndarray:
    pairs, days = ranks.shape
    cells = ranks + np.arange(pairs)[:, None] * (days + 1)
    ties = np.bincount(cells.ravel(), minlength=pairs * (days + 1)).reshape(
        pairs, days + 1
    )
    ties[:, days] = 0
    up_to = ties.cumsum(axis=1)
    centred = up_to - ties / 2 - up_to[:, -1:] / 2
    return np.where(ranks < days, centred.ravel()[cells], 0.0)


def _count_tied_pairs(ordered: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How many pairs among the first `n` of each sorted row are equal."""
    place = np.arange(ordered.shape[1])
    run_start = np.maximum.accumulate(
        np.where(np.diff(ordered, prepend=-1) != 0, place, 0), axis=1
    )
    return np.where(place < n[:, None], place - run_start, 0).sum(axis=1)


def count_inversions(ranks: np.ndarray) -> np.ndarray:
    """How many pairs of each row are out of order: the distance its elements move in a merge sort."""
    pairs, days = ranks.shape
    levels = (days - 1).bit_length()
    padded = np.full((pairs, 1 << levels), days)
    padded[:, :days] = ranks
    place = np.arange(1 << levels)
    inversions = np.zeros(pairs, dtype=np.int64)
    for level in range(levels):
        in_right_half = (place >> level) & 1
        merged = np.sort(
            (2 * padded + in_right_half).reshape(pairs, -1, 2 << level)
        ).reshape(pairs, -1)
        inversions += (in_right_half - (merged & 1)) @ place
    return inversions
