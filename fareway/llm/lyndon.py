"""Runs of a sequence, from the longest Lyndon word that starts at each place.

A Lyndon word is smaller than all its proper suffixes. In every run, a stretch
that repeats with some period, one period's worth starting at the right place is
such a word, for the order of symbols or for the reversed one, and it is the
longest that starts there. So the longest Lyndon words under both orders name
every run, and comparing the sequence with itself one period further extends
each to its full length.

The longest Lyndon words come from the first phase of a suffix sorter that
groups suffixes: it starts with one group per symbol and, from the largest group
to the smallest, appends the group's word to the words just before it. When a
group's turn comes, its word is final, and two places are in one group exactly
if the same Lyndon word starts there.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """Per place, the length of the longest Lyndon word that starts there, and a number that equal words share.

    ``symbols`` are whole numbers from 0; their order is that of the sequence.
    """
    n = len(symbols)
    top = max(symbols, default=-1)
    # The groups in order: a list linked both ways, with -1 below the first.
    below, length = list(range(-1, top)), [1] * (top + 1)
    above = list(range(1, top + 2))
    members: list[list[int]] = [[] for _ in length]
    for i, s in enumerate(symbols):
        members[s].append(i)
    group, word = list(symbols), [0] * n
    # For each place, shifted by one, a place at or before it; those that point to themselves had no turn yet.
    earlier = list(range(n + 1))

    now = top
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        members[now] = []
        size = length[now]
        for i in own:
            earlier[i + 1] = i
            word[i] = size
        followed: dict[int, int] = {}
        for i in own:
            # The nearest earlier place whose turn is still to come; paths are halved on the way.
            j = i
            while earlier[j] != j:
                earlier[j] = earlier[earlier[j]]
                j = earlier[j]
            if j:
                followed[j - 1] = followed.get(j - 1, 0) + 1
        # Places followed by the same number of these words stay together; more of them is larger.
        moved: dict[tuple[int, int], int] = {}
        order = followed.items() if len(followed) == 1 else sorted(followed.items(), key=lambda x: -x[1])
        for j, times in order:
            old = group[j]
            new = moved.get((old, times))
            if new is None:
                new = moved[old, times] = len(length)
                length.append(length[old] + times * size)
                members.append([])
                # It comes right above the old group; whatever was there is no higher than the present one.
                below.append(old)
                above.append(above[old])
                below[above[old]] = above[old] = new
            group[j] = new
            members[new].append(j)
        now = below[now]
    return word, group


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many entries at the start of both are the same, looking at twice as many each time."""
    n, at, step = min(len(x), len(y)), 0, 16
    while at < n:
        differ = np.flatnonzero(x[at : min(at + step, n)] != y[at : min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return n


def find_runs(symbols: list[int], least: int, times: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs at least ``least`` and at least ``times`` periods long, in order.

    A run is a longest stretch with its smallest period. ``times`` is 3 or more.
    """
    if len(symbols) < least:
        return []
    top, x, found = max(symbols), np.array(symbols), set()
    for order in (symbols, [top - s for s in symbols]):
        size, group = map(np.array, lyndon_groups(order))
        places = np.arange(len(x))
        later = places + size
        # A run this long holds its Lyndon word twice in a row; only the first of such a row is extended.
        twice = later < len(x)
        twice[twice] = group[later[twice]] == group[twice]
        before = places - size
        first = twice & ((before < 0) | (group[before] != group))
        for i in np.flatnonzero(first):
            period = int(size[i])
            start = i - _common(x[:i][::-1], x[: i + period][::-1])
            length = i + period + _common(x[i:], x[i + period :]) - start
            if length >= max(least, times * period):
                found.add((int(start), int(length), period))
    return sorted(found, key=lambda r: (r[0], r[2]))
