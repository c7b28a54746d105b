"""Suffix arrays over many short texts at once, by two-stage sorting.

Only suffixes that are smaller than the one starting a character later are
sorted directly.  All others follow from them: scanning the sorted suffixes
by first character, the suffix one character longer belongs at the next free
place of its own character's bucket.  Suffixes are ordered by at least their
first ``DEPTH`` characters, which is as far as matches are asked for.
"""

from __future__ import annotations

import numpy as np

_PACKED = 7  # characters of nine bits in a 64-bit word
_WORDS = 15
DEPTH = _PACKED * _WORDS


def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a 0, and where each begins.

    Characters are bytes plus one, so the end of a text is smaller than any.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    codes = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    codes[np.cumsum(sizes) - 1] = 0
    return codes, np.cumsum(sizes) - sizes


def _words(codes: np.ndarray) -> np.ndarray:
    """The next seven characters of every position as one number."""
    one = np.concatenate([codes, np.zeros(DEPTH + _PACKED, np.uint16)]).astype(np.uint64)
    two = (one[:-1] << np.uint64(9)) | one[1:]
    four = (two[:-2] << np.uint64(18)) | two[2:]
    return (four[:-3] << np.uint64(27)) | (four[3:] & np.uint64((1 << 27) - 1))


def _sort_directly(positions: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Sort suffixes by words, going on only with those that still tie."""
    order = np.argsort(words[positions], kind="stable")
    positions = positions[order]
    first = words[positions]
    group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]]))[:len(positions)]
    tied = np.arange(len(positions))
    for depth in range(_PACKED, DEPTH, _PACKED):
        same = group[1:] == group[:-1]
        stay = np.zeros(len(tied), bool)
        stay[1:] |= same
        stay[:-1] |= same
        tied, group = tied[stay], group[stay]
        if not len(tied):
            break
        key = words[positions[tied] + depth]
        order = np.lexsort((key, group))
        positions[tied] = positions[tied][order]
        group, key = group[order], key[order]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (key[1:] != key[:-1])]))
    return positions


def sort_suffixes(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffix positions and each one's common prefix with the one before.

    ``wanted`` marks the suffixes to sort; a few more may come along, those
    that wanted ones are derived from.  Prefixes count up to ``DEPTH``.
    """
    n = len(codes)
    step = np.diff(codes.astype(np.int32), append=-1)
    change = np.where(step != 0, np.arange(n), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = step[change] > 0  # than the suffix one later
    base = smaller | (codes == 0)
    # A suffix that is derived needs its successors up to a directly sorted one.
    next_base = np.minimum.accumulate(np.where(base, np.arange(n), n)[::-1])[::-1]
    reach = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(wanted)
    np.add.at(reach, at, 1)
    np.add.at(reach, next_base[at] + 1, -1)
    keep = np.cumsum(reach[:n]) > 0

    words = _words(codes)
    direct = _sort_directly(np.flatnonzero(keep & smaller & (codes > 0)), words)
    bounds = np.searchsorted(codes[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(258)]
    waiting[0].append(np.flatnonzero(keep & (codes == 0)))
    derived = keep & ~base
    result = []
    for char in range(257):
        bucket = []
        level = np.concatenate(waiting[char]) if waiting[char] else np.empty(0, np.int64)
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[derived[before] & (codes[before] == char)] if char else before[:0]
        bucket.append(direct[bounds[char]:bounds[char + 1]])
        done = np.concatenate(bucket)
        if not len(done):
            continue
        result.append(done)
        before = done[done > 0] - 1
        before = before[derived[before] & (codes[before] > char)]
        heads = codes[before]
        order = np.argsort(heads, kind="stable")
        before, heads = before[order], heads[order]
        cuts = np.flatnonzero(np.diff(heads)) + 1
        for part in np.split(before, cuts):
            if len(part):
                waiting[codes[part[0]]].append(part)
    suffixes = np.concatenate(result) if result else np.empty(0, np.int64)
    text_end = np.minimum.accumulate(np.where(codes == 0, np.arange(n), n)[::-1])[::-1]
    left = text_end[suffixes] - suffixes
    common = _common_prefixes(suffixes, words)
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    return suffixes, common


def _common_prefixes(suffixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    common = np.zeros(len(suffixes), np.int64)
    pair = np.arange(1, len(suffixes))
    for depth in range(0, DEPTH, _PACKED):
        if not len(pair):
            break
        differs = words[suffixes[pair] + depth] ^ words[suffixes[pair - 1] + depth]
        for chars in range(1, _PACKED + 1):
            common[pair] += (differs >> np.uint64(9 * (_PACKED - chars))) == 0
        pair = pair[differs == 0]
    return common
