"""Linear-time suffix sorting by grouping.

First, suffixes are grouped by their Lyndon prefix: groups are processed in
descending order, and each passes its suffixes on to the positions their
previous-smaller pointers name, which move to new groups.  Then one ascending
pass over the groups emits the order of the suffixes within each, without
renaming symbols or recursion.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order."""
    n = len(text) + 1  # with an end that is smaller than every symbol
    starts: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        starts.setdefault(symbol, []).append(i)
    members = [[n - 1], *[starts[s] for s in sorted(starts)]]
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    # neighbours in the order of groups
    lower, higher = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    previous, done = [-1] * n, bytearray(n)
    order = []
    g = len(members) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        if own:
            order.append((g, len(own)))
            for i in own:
                done[i] = 1
            followers: dict[int, int] = {}
            for i in own:
                p = i - 1
                while p >= 0 and done[p]:
                    p = previous[p]
                previous[i] = p
                if p >= 0:
                    followers[p] = followers.get(p, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for p, times in followers.items():
                moved.setdefault((-times, group[p]), []).append(p)
            # those followed most often end up highest above their old group
            for key in sorted(moved) if len(moved) > 1 else moved:
                old, new = key[1], len(members)
                positions = moved[key]
                positions.sort()
                members.append(positions)
                for p in positions:
                    group[p] = new
                above = higher[old]
                lower.append(old)
                higher.append(above)
                higher[old] = new
                lower[above] = new
        g = lower[g]
    free, at = [0] * len(members), 0
    for g, size in reversed(order):
        free[g] = at
        at += size
    out, placed = [-1] * n, bytearray(n)
    out[0], placed[n - 1] = n - 1, 1
    for k in range(n):
        j = out[k] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = previous[j]
    return out[1:]
