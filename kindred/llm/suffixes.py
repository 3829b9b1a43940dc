"""Suffix order of a sequence of integers in linear time, without recursion.

Every suffix begins with a longest Lyndon word, a word smaller than all its own
suffixes. Suffixes that share it form a group, and groups stand in the order of their
words. The groups are found from the largest to the smallest: each suffix of a finished
group extends the word of the nearest smaller suffix before it. Within a group the order
is that of what follows the word, which is a smaller suffix and so already in its place.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix the first place of its group in suffix order, and the length of its Lyndon word."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes, group, place = np.zeros(n, np.int64), np.empty(n, np.int64), np.empty(n, np.int64)
    sizes[first] = np.diff(np.append(first, n))
    group[order], place[order] = np.repeat(first, sizes[first]), np.arange(n)
    order, sizes, group, place = order.tolist(), sizes.tolist(), group.tolist(), place.tolist()
    length, smaller, end = [1] * n, [-1] * n, n
    while end:
        low = group[order[end - 1]]
        members = order[low:end]
        for i in members:
            p = i - 1
            while p >= 0 and group[p] > low:
                p = smaller[p]
            smaller[i] = p
        parents = []
        for i in members:
            p, chain = smaller[i], [i]
            while p >= 0 and group[p] == low:
                chain.append(p)
                p = smaller[p]
            for q in chain:
                smaller[q] = p
            if p >= 0:
                parents.append(p)
        word = length[members[0]]
        while parents:  # once more for parents that several members extend
            extended = dict.fromkeys(parents)
            for p in extended:
                g = group[p]
                sizes[g] -= 1
                last, at = g + sizes[g], place[p]
                other = order[last]
                order[at], place[other], order[last], place[p] = other, at, p, last
                length[p] += word
            for p, g in [(p, group[p] + sizes[group[p]]) for p in extended]:
                group[p] = g
                sizes[g] += 1
            if len(extended) == len(parents):
                break
            for i, p in enumerate(parents):
                if p in extended:
                    del extended[p]
                    parents[i] = -1
            parents = [p for p in parents if p >= 0]
        end = low
    return group, length


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; a suffix stands before those that it begins."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    group, length = lyndon_groups(symbols)
    after = np.arange(n) + np.array(length)
    waiting = np.argsort(after, kind="stable")
    bounds = np.searchsorted(after[waiting], np.arange(n + 2)).tolist()
    waiting, free, found = waiting.tolist(), list(range(n)), [0] * n
    for rank in range(-1, n):
        k = n if rank < 0 else found[rank]
        for i in waiting[bounds[k] : bounds[k + 1]]:
            g = group[i]
            found[free[g]] = i
            free[g] += 1
    return np.array(found)
