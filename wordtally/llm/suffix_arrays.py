"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np

# Prefixes longer than this are compared in growing pieces instead of code by code.
SHORT = 64


def ranks(names: np.ndarray, known: int = 1) -> np.ndarray:
    """The rank of each suffix of ``names``, where equal names say that ``known`` codes are equal.

    Names of pairs tell twice as many codes apart; they are sorted again until all differ.
    """
    following = np.zeros(len(names), np.int64)
    following[:-known] = names[known:] + 1
    pairs = names * (following.max(initial=0) + 1) + following
    order = np.argsort(pairs)
    ordered = pairs[order]
    pairs[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) if len(order) else 0
    return pairs if len(order) == 0 or pairs[order[-1]] == len(names) - 1 else ranks(pairs, 2 * known)


def _names(codes: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers for the ``ordered`` substrings between leftmost smaller places: equal ones share theirs."""
    length = np.zeros(len(codes), np.int64)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    one, other = ordered[:-1], ordered[1:]
    same = length[one] == length[other]
    open_, at = np.flatnonzero(same), 0
    while len(open_):
        differ = codes[one[open_] + at] != codes[other[open_] + at]
        same[open_[differ]] = False
        at += 1
        open_ = open_[~differ & (length[one[open_]] > at)]
    return np.concatenate([[0], np.cumsum(~same)])


def _spread(found: list[np.ndarray], codes: np.ndarray, order: np.ndarray, free: np.ndarray, step: int) -> None:
    """Put the suffixes ``found``, in that order, into the next free slots of their codes' buckets."""
    places = np.concatenate(found)
    if len(places):
        code = codes[places]
        by_code = np.argsort(code, kind="stable")
        places, code = places[by_code], code[by_code]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        counts = np.diff(np.append(first, len(code)))
        order[free[code] + step * (np.arange(len(code)) - np.repeat(first, counts))] = places
        free[code[first]] += step * counts


def _induce(codes: np.ndarray, smaller: np.ndarray, buckets: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost smaller ones in the order of ``seeds``.

    A bucket holds the suffixes that begin with one code. Each is read at once but for
    repeats of its own code, which follow one step later each.
    """
    order = np.full(len(codes), -1)
    seeds = seeds[np.argsort(codes[seeds], kind="stable")]
    seed_ends = np.searchsorted(codes[seeds], np.arange(len(buckets)))
    used = np.flatnonzero(np.diff(buckets))
    for forward in (True, False):
        free = buckets[:-1].copy() if forward else buckets[1:] - 1
        wanted = ~smaller if forward else smaller
        step = 1 if forward else -1
        if not forward:
            larger_ends = filled
            order[0] = len(codes) - 1
        for code in used if forward else used[:0:-1]:
            edge = buckets[code] if forward else buckets[code + 1] - 1
            wave, found = order[edge:free[code]] if forward else order[free[code] + 1:edge + 1][::-1], []
            while len(wave):
                before = wave[wave > 0] - 1
                before = before[wanted[before]]
                own = codes[before] == code
                wave = before[own]
                found.append(before[~own])
                order[free[code] + step * np.arange(len(wave))] = wave
                free[code] += step * len(wave)
            rest = (seeds[seed_ends[code]:seed_ends[code + 1]] if forward
                    else order[buckets[code]:larger_ends[code]][::-1])
            before = rest[rest > 0] - 1
            found.append(before[wanted[before]])
            _spread(found, codes, order, free, step)
        filled = free
    return order


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``codes`` in order; shorter ones first. Codes go from 0 to some hundreds.

    Suffixes are classed as smaller or larger than the next one. The substrings between
    leftmost smaller suffixes are sorted by induction and named; their names are sorted
    recursively, and all other suffixes are induced from them in linear time.
    """
    codes = np.append(np.asarray(codes, np.int16) + 1, 0).astype(np.int16)
    places = np.arange(len(codes))
    differs = np.append(codes[1:] != codes[:-1], True)
    change = np.minimum.accumulate(np.where(differs, places, len(codes))[::-1])[::-1]
    smaller = codes[change] < np.append(codes, 0)[change + 1]
    smaller[-1] = True
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return places[:0]
    buckets = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    order = _induce(codes, smaller, buckets, leftmost)
    is_leftmost = np.zeros(len(codes), bool)
    is_leftmost[leftmost] = True
    ordered = order[is_leftmost[order]]
    named = np.empty(len(codes), np.int64)
    named[ordered] = _names(codes, leftmost, ordered)
    return _induce(codes, smaller, buckets, leftmost[np.argsort(ranks(named[leftmost]))])[1:]


def _equal_codes(codes: np.ndarray, one: int, other: int, barrier: int) -> int:
    """How many codes from ``one`` on equal those from ``other`` on, before ``barrier``."""
    total, size = 0, SHORT
    while size:
        size = min(size, len(codes) - max(one, other) - total)
        a, b = codes[one + total:one + total + size], codes[other + total:other + total + size]
        stop = (a != b) | (a == barrier)
        if stop.any():
            return total + int(stop.argmax())
        total, size = total + size, 2 * size
    return total


def common_prefixes(codes: np.ndarray, order: np.ndarray, barrier: int = -1) -> np.ndarray:
    """For each place of ``codes``, how much its suffix has in common with the one before it in ``order``.

    Prefixes end before the code ``barrier``. Where the code to the left is the same for both
    suffixes, the length is that of the place to the left less one, so only the others are compared.
    """
    before = np.full(len(codes), -1)
    before[order[1:]] = order[:-1]
    padded, places = np.append(codes, -1), np.arange(len(codes))
    compared = (places == 0) | (before <= 0) | (padded[places - 1] != padded[before - 1]) | (padded[places - 1] == barrier)
    start = np.flatnonzero(compared)
    length = np.zeros(len(start), np.int64)
    open_ = np.flatnonzero(before[start] >= 0)
    for at in range(SHORT):
        one, other = start[open_] + at, before[start[open_]] + at
        code = padded[one]
        open_ = open_[(code == padded[other]) & (code != barrier) & (code != -1)]
        length[open_] += 1
    for number in open_:
        one, other = int(start[number]), int(before[start[number]])
        length[number] = SHORT + _equal_codes(codes, one + SHORT, other + SHORT, barrier)
    last = np.cumsum(compared) - 1
    return np.maximum(length[last] - (places - start[last]), 0)
