"""Edit distance between two strings or two sequences of words."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def edit_distance(a: Sequence[Hashable], b: Sequence[Hashable]) -> int:
    """Insertions, deletions and substitutions, computed a whole column of bits at a time."""
    if not a or not b:
        return len(a) + len(b)
    at: dict[Hashable, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    more, less = full, 0
    for c in b:
        equal = at.get(c, 0)
        same = equal | less
        carried = (((equal & more) + more) ^ more) | equal
        rise, fall = less | ~(carried | more) & full, more & carried
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, (fall << 1) & full
        more, less = fall | ~(same | rise) & full, rise & same
    return distance
