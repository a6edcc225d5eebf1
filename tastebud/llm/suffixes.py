"""Suffix arrays by grouping, in linear time."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``symbols`` (non-negative numbers) in order.

    Suffixes are first grouped by their longest Lyndon prefix. Groups are taken from
    the highest down: each suffix of a group extends the prefix of the nearest
    earlier suffix in a lower group, its previous smaller one, which moves to a group
    of its own. Then suffixes are emitted in order: one suffix settles the place of
    all those whose next smaller suffix it is.
    """
    text = [s + 1 for s in symbols] + [0]
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    for i, s in enumerate(order):
        place[s] = i
        group[s] = group[order[i - 1]] if i and text[order[i - 1]] == text[s] else i
        size[group[s]] += 1
    smaller = list(range(-1, n - 1))
    end = n
    while end:
        current = group[order[end - 1]]
        times: dict[int, int] = {}
        for s in order[current:end]:
            p = smaller[s]
            while p >= 0 and group[p] >= current:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        by_times: dict[int, list[int]] = {}
        for p, k in times.items():
            by_times.setdefault(k, []).append(p)
        for k in sorted(by_times, reverse=True):
            for p in by_times[k]:  # to the end of its group
                size[group[p]] -= 1
                last = group[p] + size[group[p]]
                other, at = order[last], place[p]
                order[last], order[at] = p, other
                place[p], place[other] = last, at
            starts = [group[p] + size[group[p]] for p in by_times[k]]
            for p, start in zip(by_times[k], starts):
                group[p] = start
                size[start] += 1
        end = current
    free = list(range(n))
    done = [False] * n
    order[0], done[n - 1] = n - 1, True
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not done[s]:
            order[free[group[s]]] = s
            free[group[s]] += 1
            done[s] = True
            s = smaller[s]
    return order[1:]
