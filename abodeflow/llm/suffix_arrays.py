"""Suffix arrays and common prefixes of many texts at once, in numpy.

Texts are laid end to end.  A position's *key* packs the symbols that start there, and
``left`` is the number of symbols up to the end of its own text, so no comparison runs
into the next text.
"""

from __future__ import annotations

import numpy as np

POSITION_BITS = 21
LANES = 8192


def pack_bytes(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Keys of seven bytes each, nine bits a byte; zero stands for the end of the text."""
    keys = np.zeros(len(data), dtype=np.int64)
    symbols = np.zeros(len(data) + 7, dtype=np.int64)
    symbols[: len(data)] = data
    symbols[: len(data)] += 1
    for k in range(7):
        keys <<= 9
        keys |= np.where(left > k, symbols[k : k + len(data)], 0)
    return keys


def suffix_array(keys: np.ndarray, left: np.ndarray, step: int) -> np.ndarray:
    """Positions in the order of their suffixes (Larsson-Sadakane refinement).

    ``step`` is the number of symbols in a key.  Suffixes are first grouped by key; each
    round then sorts only the groups that are still larger than one, by the group of the
    suffix ``h`` symbols on, and doubles ``h``.  Equal suffixes stay in text order.
    """
    size = len(keys)
    order = np.argsort(keys)
    ranks = np.empty(size, dtype=np.int64)
    slots = np.arange(size)
    many, ranks[order] = _groups(keys[order], slots)
    active = slots[many]
    packed = size < (1 << POSITION_BITS) - 1
    h = step
    while len(active):
        who = order[active]
        ahead = np.where(left[who] > h, ranks[np.minimum(who + h, size - 1)] + 1, 0)
        if packed:  # group, next group and position fit one integer, which sorts fastest
            both = (ranks[who] << (2 * POSITION_BITS)) | (ahead << POSITION_BITS) | who
            both.sort()
            who = both & ((1 << POSITION_BITS) - 1)
            both >>= POSITION_BITS
            ended = both & ((1 << POSITION_BITS) - 1) == 0
        else:
            by = np.lexsort((who, ahead, ranks[who]))
            who, ahead = who[by], ahead[by]
            changed = np.diff(ranks[who], prepend=-1).astype(bool) | np.diff(ahead, prepend=-1).astype(bool)
            both, ended = np.cumsum(changed), ahead == 0
        order[active] = who
        many, ranks[who] = _groups(both, active)
        # Suffixes of one group that have all ended are equal: nothing is left to compare.
        active = active[many & ~ended]
        h *= 2
    return order


def _groups(values: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted ``values`` at ``slots``: whether each is in a group larger than one, and
    the first slot of its group."""
    first = np.empty(len(values), dtype=bool)
    first[:1] = True
    np.not_equal(values[1:], values[:-1], out=first[1:])
    last = np.append(first[1:], True)[: len(values)]
    start = np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))
    return ~(first & last), slots[start]


def common_prefixes(order: np.ndarray, keys: np.ndarray, left: np.ndarray, step: int) -> np.ndarray:
    """Symbols that each position's suffix shares with the one before it in ``order``.

    Kasai's method: in text order, the next suffix shares at least one symbol less than
    the last one did.  The text is cut into lanes that advance together, so each numpy
    call moves thousands of positions.  With ``step`` over one, keys are those of
    ``pack_bytes``.
    """
    size = len(order)
    shared = np.zeros(size, dtype=np.int64)
    if not size:
        return shared
    before = np.full(size, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    bounds = np.linspace(0, size, min(size, LANES) + 1).astype(np.int64)
    at, stop = bounds[:-1].copy(), bounds[1:]
    h = np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        most = np.where(other >= 0, np.minimum(left[at], left[other]), 0)
        differ = keys[np.minimum(at + h, size - 1)] ^ keys[np.minimum(other + h, size - 1)]
        longer = h + step
        if step > 1:
            equal = step - 1 - (np.frexp((differ & ~(differ >> 1)).astype(np.float64))[1] - 1) // 9
            longer = np.where(differ == 0, longer, h + equal)
        else:
            longer = np.where(differ == 0, longer, h)
        done = (differ != 0) | (longer >= most)
        value = np.minimum(longer, most)
        shared[at[done]] = value[done]
        h = np.where(done, np.maximum(value - 1, 0), longer)
        at = at + done
        if (at == stop).any():
            rest = at < stop
            at, stop, h = at[rest], stop[rest], h[rest]
    return shared


def longest_repeats(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each position, the longest string starting there that also starts elsewhere:
    the larger of the common prefixes with both neighbours."""
    after = np.zeros_like(shared)
    after[order[:-1]] = shared[order[1:]]
    return np.maximum(shared, after)
