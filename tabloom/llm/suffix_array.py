"""Suffix arrays by induced sorting, in numpy, one character bucket at a time."""

from __future__ import annotations

import numpy as np


def _ranked(names: np.ndarray, enough: int) -> np.ndarray:
    """Ranks of the suffixes of `names` by their first `enough` names, by doubling."""
    ranks = names.astype(np.int64)
    width = 1
    while width < enough:
        after = np.zeros_like(ranks)
        after[:-width] = ranks[width:] + 1 if width < len(ranks) else 0
        keys = ranks * (int(ranks.max()) + 2) + after
        unique, ranks = np.unique(keys, return_inverse=True)
        if len(unique) == len(keys):
            break
        width *= 2
    return ranks


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `text` in the order of the suffixes there, exact in the first `depth` characters.

    `text` holds small integers and ends with a 0, the only one.

    A suffix is of smaller type if it is less than the next one. The leftmost of each such
    stretch are sorted first: by the substrings up to the next of them, then by ranks of those.
    The order of the larger ones follows from a pass up the buckets, that of the smaller ones
    from a pass down: each sorted suffix tells where the one before it goes.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])
    # Within a run of one character, the type is that of the run's last position.
    last = np.repeat(change, np.diff(np.append(-1, change)))
    smaller = np.ones(n, bool)
    smaller[:-1] = text[last] < text[last + 1]
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    counts = np.bincount(text)
    ends = np.cumsum(counts)

    def induce(seeds: np.ndarray) -> np.ndarray:
        """Sort all suffixes from leftmost smaller ones given in order."""
        order = np.full(n, -1, np.int64)
        seeded = text[seeds]
        seeds = seeds[np.argsort(seeded, kind="stable")]
        per = np.bincount(seeded, minlength=len(counts))
        tails = np.split(seeds, np.cumsum(per)[:-1])
        heads = ends - counts
        for c in range(len(counts)):
            todo = order[ends[c] - counts[c]:heads[c]]
            while True:  # larger ones that begin with c make others that do, run by run
                before = todo[todo > 0] - 1
                before = before[~smaller[before]]
                heads_now = heads[c]
                _place(order, before, text, heads, 1)
                todo = order[heads_now:heads[c]]
                if not len(todo):
                    break
            before = tails[c][tails[c] > 0] - 1
            _place(order, before[~smaller[before]], text, heads, 1)
        heads = ends.copy()
        larger_ends = ends - np.bincount(text[smaller], minlength=len(counts))
        for c in range(len(counts) - 1, -1, -1):
            todo = order[heads[c]:ends[c]][::-1]
            while True:
                before = todo[todo > 0] - 1
                before = before[smaller[before]]
                heads_now = heads[c]
                _place(order, before, text, heads, -1)
                todo = order[heads[c]:heads_now][::-1]
                if not len(todo):
                    break
            before = order[ends[c] - counts[c]:larger_ends[c]][::-1]
            before = before[before > 0] - 1
            _place(order, before[smaller[before]], text, heads, -1)
        order[0] = n - 1
        return order

    if len(left) > 1:
        order = induce(left)
        is_left = np.zeros(n, bool)
        is_left[left] = True
        sorted_left = order[is_left[order]]
        # Equal substrings up to the next leftmost smaller suffix get one name.
        following = np.append(left[1:], n - 1)
        size = np.zeros(n, np.int64)
        size[left] = following - left + 1
        a, b = sorted_left[:-1], sorted_left[1:]
        same = size[a] == size[b]
        at, k = np.flatnonzero(same), 0
        while len(at):
            equal = text[a[at] + k] == text[b[at] + k]
            same[at[~equal]] = False
            k += 1
            at = at[equal]
            at = at[size[a[at]] > k]
        names = np.zeros(n, np.int64)
        names[sorted_left] = np.concatenate([[0], np.cumsum(~same)])
        left = left[np.argsort(_ranked(names[left], depth), kind="stable")]
    return induce(left)


def _place(order: np.ndarray, suffixes: np.ndarray, text: np.ndarray, heads: np.ndarray, step: int) -> None:
    """Append suffixes, in order, to their buckets: upwards from `heads`, or downwards."""
    if not len(suffixes):
        return
    chars = text[suffixes]
    by = np.argsort(chars, kind="stable")
    chars, suffixes = chars[by], suffixes[by]
    first = np.flatnonzero(np.append(True, chars[1:] != chars[:-1]))
    sizes = np.diff(np.append(first, len(chars)))
    within = np.arange(len(chars)) - np.repeat(first, sizes)
    order[heads[chars] + within if step > 0 else heads[chars] - 1 - within] = suffixes
    heads[chars[first]] += step * sizes
