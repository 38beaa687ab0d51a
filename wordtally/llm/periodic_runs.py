"""Runs of repeated words, as maximal pairs of an LCP-interval tree.

Two places whose texts agree for exactly ``length`` words and differ just before form a
maximal pair. If they lie no further apart than that length, the stretch from the first place
to the end of the second agreement repeats with their distance as its period, and no
neighbouring word extends it. So the pairs are the runs, without any search to the sides.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.suffix_arrays import common_prefixes, ranks
from wordtally.llm.texts import WORD, text_function

LEAST_WORDS = 12


def _has_repeats(codes: np.ndarray, size: int) -> bool:
    """False only if no ``size`` codes in a row occur twice."""
    if len(codes) <= size:
        return False
    mixed = np.zeros(len(codes) - size + 1, np.uint64)
    for at in range(size):
        mixed = (mixed + codes[at:at + len(mixed)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


class _Pairs:
    """Maximal pairs found while intervals are joined, kept as ``(start, length) -> period``."""

    def __init__(self, codes: np.ndarray, least: int):
        # The class of a place is the code to its left; the first place has one of its own.
        self.classes = [-1, *codes.tolist()]
        self.least, self.runs = least, {}

    def join(self, places: list[int], more: list[int], length: int) -> list[int]:
        """Both ordered lists as one; places of different lists have ``length`` codes in common.

        The smallest period leads from a place to its neighbour in the other list, so only
        neighbours are paired. Longer distances give the same run with a multiple of its period.
        """
        if len(places) < len(more):
            places, more = more, places
        slots = [bisect_left(places, place) for place in more]
        for place, slot in zip(more, slots):
            for start, stop in ((places[slot - 1] if slot else -length, place),
                                (place, places[slot] if slot < len(places) else place + length + 1)):
                period = stop - start
                if (period <= length and length + period >= self.least and start >= 0
                        and self.classes[start] != self.classes[stop]):
                    run = start, length + period
                    self.runs[run] = min(period, self.runs.get(run, period))
        for place, slot in zip(reversed(more), reversed(slots)):
            places.insert(slot, place)
        return places


def find_runs(codes: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``start, period, length`` of every run of at least ``least`` codes and two periods, in order.

    Suffixes with a common prefix form an interval of the suffix array. Intervals are joined
    from the longest prefixes up, the shorter list of places into the longer one.
    """
    # A run has at least half its codes in common at its start and one period on.
    shortest = (least + 1) // 2
    if not _has_repeats(codes, shortest):
        return []
    order = np.argsort(ranks(codes))
    prefixes = common_prefixes(codes, order)[order].tolist()
    pairs = _Pairs(codes, least)
    intervals: list[tuple[int, list[int]]] = []
    for place, following in zip(order.tolist(), [*prefixes[1:], 0]):
        places = [place]
        while intervals and intervals[-1][0] >= following:
            length, others = intervals.pop()
            places = pairs.join(others, places, length)
            if length == following:
                break
        if following >= shortest:
            intervals.append((following, places))
    return sorted((start, period, length) for (start, length), period in pairs.runs.items())


def _describe(text: str) -> tuple[int, int | None, int | None, int | None, int | None, str, str]:
    words = WORD.findall(text)
    numbers: dict[str, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
    listed = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, period, length in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = " ".join(word for word, depth in zip(words, np.cumsum(repeated).tolist()) if not depth)
    start, period, length = min(runs, key=lambda run: (-run[2], run[0], run[1]), default=(None, None, None))
    return (len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus a struct ``runs`` on the stretches of words in each text that repeat periodically.

    A run is a stretch of 12 words or more that holds its smallest period twice or more and
    that no neighbouring word extends. ``n_runs`` counts them; ``start``, ``length``,
    ``period`` and ``exponent_milli`` (periods held, in thousandths) describe the longest,
    null without runs. ``runs_sha256`` is the digest of all runs, ``collapsed_sha256`` that of
    the words left if each run keeps its first period only. Null texts count as empty; every
    row is judged alone, so repeated rows get equal results.
    """
    schema = ("n_runs long, start long, length long, period long, exponent_milli long, "
              "runs_sha256 string, collapsed_sha256 string")
    return docs.withColumn("runs", text_function(lambda: _describe, schema)(F.col(text)))
