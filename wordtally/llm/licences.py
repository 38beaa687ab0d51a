"""Licence notices in documents, by the Dice coefficient of word bigrams with known notices."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.licence_notices import NOTICES
from wordtally.llm.texts import read_documents

THRESHOLD = 0.8
# Words so common that they tell little about a text.
COMMON = set("a an and any be by for in is it may not of or that the this to with you".split())
# A part of a notice with fewer words may lack the very words that name the licence.
LONG_NOTICE = 20

_WORD = re.compile(r"[^\W_]+")
_DIGIT = re.compile(r"[0-9]")
_BLANK_LINES = r"\n[ \t\r]*\n"

_NOTICE = ("array<struct<licence string, pairs array<string>, telling array<string>, versions array<string>, "
           "first string, last string, size int, filled int, needed int, longest int, low double, high double>>")
_PLACE = "array<struct<first int, last int, kind string, shared int, dice double, licence string>>"


def _pairs(text: str) -> list[str]:
    words = _WORD.findall(text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def notice_bigrams(notice: str) -> list[str]:
    """Distinct word bigrams of a notice in lower case, punctuation dropped."""
    return sorted(set(_pairs(notice)))


def known_notices(notices: dict[str, list[str]], threshold: float) -> list[dict]:
    """The notices with their bigrams, size bounds and telling bigrams.

    A text that reaches ``threshold`` with a notice of ``n`` bigrams shares ``t * n / (2 - t)``
    of them or more. So it has one of any ``n`` less that number plus one; the rarest of the
    notice are taken for that.
    """
    texts = [(name, pairs) for name, wordings in notices.items() for notice in wordings if (pairs := _pairs(notice))]
    used = Counter(pair for _, pairs in texts for pair in set(pairs))
    known = []
    for name, pairs in texts:
        own, short = sorted(set(pairs)), len(set(pairs)) < LONG_NOTICE
        needed = math.ceil(len(own) * threshold / (2 - threshold) - 1e-9)
        rarest = sorted(own, key=lambda pair: (sum(word in COMMON for word in pair.split()), used[pair], pair))
        known.append({
            "licence": name, "pairs": own, "telling": rarest[:len(own) - needed + 1],
            "versions": sorted({word for pair in own for word in pair.split() if _DIGIT.search(word)}) if short else [],
            "first": pairs[0], "last": pairs[-1], "size": len(own), "filled": len(own) if short else 0, "needed": needed,
            "longest": math.floor(len(pairs) * (2 - threshold) / threshold + 1e-9),
            "low": len(own) * threshold / (2 - threshold) - 1e-9, "high": len(own) * (2 - threshold) / threshold + 1e-9,
        })
    return known


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _part(array: Column, first: Column, last: Column) -> Column:
    """The items from ``first`` to ``last``, counted from 0."""
    return F.slice(array, first + 1, last - first + 1)


def _words(text: Column) -> Column:
    """The words of a text in lower case, after an empty one that stands for what precedes them."""
    return F.split(F.lower(F.rtrim(F.regexp_replace(F.concat(F.lit("\n"), text), r"[^\p{L}\p{N}]+", " "))), " ")


def _word_pairs(words: Column) -> Column:
    """Each word with the next one; the last word alone."""
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def _dice(notice: Column, words: Column, pairs: Column, first: Column, last: Column, filled: Column) -> Column:
    """``dice, shared`` of the bigrams from ``first`` to ``last``; 0 where a version number of the notice is missing."""
    named = F.size(F.array_except(notice["versions"], _part(words, first, last + 1))) == 0
    return _with(F.array_distinct(_part(pairs, first, last)), lambda own: _with(
        F.when(named, F.size(F.array_intersect(own, notice["pairs"]))).otherwise(0),
        lambda shared: F.struct((2 * shared / (F.greatest(F.size(own), filled) + notice["size"])).alias("dice"),
                                shared.alias("shared"))))


def _whole_passages(pieces: Column, words: Column, pairs: Column, known: Column, telling: list[str], threshold: float) -> Column:
    """Lines, and paragraphs of several lines, that reach the threshold as a whole."""
    def between(kind: str, ends: Callable[[Column], Column]) -> Column:
        breaks = F.array_compact(F.transform(pieces, lambda piece, i: F.when((i == 0) | (i == F.size(pieces) - 1) | ends(piece), i)))
        return _with(breaks, lambda at: F.zip_with(
            F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at)),
            lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last"), F.lit(kind).alias("kind"))))

    def best(passage: Column) -> Column:
        own = F.array_distinct(_part(pairs, passage["first"], passage["last"]))
        return _with(own, lambda own: F.array_max(F.transform(
            F.filter(known, lambda notice: F.size(own).between(notice["low"], notice["high"]) & F.arrays_overlap(notice["telling"], own)),
            lambda notice: _with(_dice(notice, words, pairs, passage["first"], passage["last"], F.lit(0)),
                                 lambda score: F.struct(score["dice"], notice["licence"], score["shared"])))))

    lines = between("line", lambda piece: piece.contains("\n"))
    paragraphs = F.filter(between("paragraph", lambda piece: piece.contains("\n") & piece.rlike(_BLANK_LINES)),
                          lambda p: F.exists(_part(pieces, p["first"], p["last"]), lambda piece: piece.contains("\n")))
    able = F.filter(F.concat(lines, paragraphs), lambda p: (p["last"] >= p["first"]) & F.exists(
        _part(pairs, p["first"], p["last"]), lambda pair: pair.isin(telling)))
    scored = F.transform(able, lambda p: _with(best(p), lambda score: F.struct(
        p["first"], p["last"], p["kind"], score["shared"].alias("shared"), score["dice"].alias("dice"), score["licence"].alias("licence"))))
    return F.filter(scored, lambda p: p["dice"] >= threshold).cast(_PLACE)


def _windows(words: Column, pairs: Column, known: Column, telling: list[str], threshold: float) -> Column:
    """Places of any kind that reach the threshold: for each start, the end with the highest coefficient.

    Only words near a telling bigram are looked at. A window starts at a bigram of the notice after
    one that isn't, or at its first, and ends likewise: any other window gains by growing.
    """
    def of_notice(notice: Column, at: Column) -> Column:
        def hit(i: Column) -> Column:
            return F.array_contains(notice["pairs"], pairs[i])

        def stretch(first: Column, length: Column) -> Column:
            return F.sequence(first.cast("int"), F.least(first + length, F.size(pairs)).cast("int") - 1)

        near = F.transform(F.filter(at, lambda i: F.array_contains(notice["telling"], pairs[i])),
                           lambda i: F.floor(i / notice["longest"]).cast("int"))
        blocks = F.filter(F.array_distinct(F.flatten(F.transform(F.array_distinct(near), lambda b: F.array(b - 1, b, b + 1)))),
                          lambda b: (b >= 0) & (b * notice["longest"] < F.size(pairs)))
        starts = F.flatten(F.transform(blocks, lambda b: F.filter(
            stretch(b * notice["longest"], notice["longest"]),
            lambda i: hit(i) & ((pairs[i] == notice["first"]) | ~hit(i - 1)) & (i + notice["needed"] <= F.size(pairs)))))

        def best(first: Column) -> Column:
            ends = F.filter(stretch(first, notice["longest"]), lambda i: (
                i >= first + notice["needed"] - 1) & hit(i) & ((pairs[i] == notice["last"]) | ~hit(i + 1)))
            return F.array_max(F.transform(ends, lambda last: _with(
                _dice(notice, words, pairs, first, last, notice["filled"]),
                lambda score: F.struct(score["dice"], (-last).alias("before"), score["shared"]))))

        return F.transform(starts, lambda first: _with(best(first), lambda score: F.struct(
            first.alias("first"), (-score["before"]).alias("last"), F.lit("window").alias("kind"), score["shared"].alias("shared"),
            score["dice"].alias("dice"), notice["licence"].alias("licence"))))

    at = F.array_compact(F.transform(pairs, lambda pair, i: F.when(pair.isin(telling), i)))
    return _with(at, lambda at: F.filter(F.flatten(F.transform(known, lambda notice: of_notice(notice, at))),
                                         lambda window: window["dice"] >= threshold)).cast(_PLACE)


def _groups(places: Column) -> Column:
    """The places in groups that don't touch each other."""
    empty = F.struct(F.array().cast(_PLACE).alias("open"), F.lit(-1).alias("reach"), F.array().cast(f"array<{_PLACE}>").alias("closed"))

    def add(state: Column, place: Column) -> Column:
        apart = place["first"] > state["reach"]
        return F.struct(
            F.when(apart, F.array(place)).otherwise(F.concat(state["open"], F.array(place))).alias("open"),
            F.greatest(state["reach"], place["last"]).alias("reach"),
            F.when(apart, F.concat(state["closed"], F.array(state["open"]))).otherwise(state["closed"]).alias("closed"))

    return F.aggregate(F.array_sort(places), empty, add, lambda state: F.concat(state["closed"], F.array(state["open"])))


def _apart(group: Column) -> Column:
    """The windows of a group with most bigrams of their notice, of which no two overlap."""
    ranked = F.reverse(F.array_sort(F.transform(group, lambda p: F.struct(
        p["shared"], p["dice"], p["licence"], (-p["first"]).alias("before"), p.alias("place")))))
    return F.aggregate(ranked, F.array().cast(_PLACE), lambda kept, item: F.when(
        F.exists(kept, lambda p: (p["first"] <= item["place"]["last"]) & (item["place"]["first"] <= p["last"])), kept,
    ).otherwise(F.concat(kept, F.array(item["place"]))))


def _reported(group: Column) -> Column:
    """The places of a group without passages that only hold other licences, and windows that a passage stands for."""
    def inside(window: Column, passage: Column) -> Column:
        return (passage["first"] <= window["first"]) & (window["last"] <= passage["last"])

    def reported(windows: Column) -> Column:
        passages = F.filter(group, lambda p: (p["kind"] != "window") & (
            ~F.exists(windows, lambda w: inside(w, p)) | F.exists(windows, lambda w: inside(w, p) & (w["licence"] == p["licence"]))))
        return _with(passages, lambda passages: F.concat(passages, F.filter(windows, lambda w: ~F.exists(
            passages, lambda p: inside(w, p) & (w["licence"] == p["licence"])))))

    return _with(F.filter(group, lambda p: p["kind"] == "window"), reported)


def _passage(pieces: Column, place: Column) -> Column:
    """The text of a place; whole lines and paragraphs keep what stands around their words."""
    before, end = pieces[place["first"] - 1], pieces[place["last"] + 1]
    head = F.when(place["kind"] == "line", F.substring_index(before, "\n", -1)).when(
        place["kind"] == "paragraph", F.ltrim(F.element_at(F.split(before, _BLANK_LINES), -1), F.lit("\n"))).otherwise("")
    tail = F.when(place["kind"] == "line", F.substring_index(end, "\n", 1)).when(
        place["kind"] == "paragraph", F.split(end, _BLANK_LINES)[0]).otherwise(F.regexp_extract(end, r"^[\p{L}\p{N}]+", 0))
    return F.concat(head, F.array_join(_part(pieces, place["first"], place["last"]), ""), tail)


def find_notices(docs: DataFrame, text: str = "text", notices: dict[str, list[str]] | None = None,
                 threshold: float = THRESHOLD) -> DataFrame:
    """One row for each passage of ``docs`` that is a known notice, with the other columns kept.

    Passages are the lines of a text, its paragraphs of several lines, and windows of words
    about as long as a notice, across line and paragraph breaks. ``licence`` is the notice
    with the highest Dice coefficient, ``dice``, if that reaches ``threshold``; ``passage``
    is its text. Of windows that overlap, the one with most bigrams of its notice counts. A
    window is left out where a whole line or paragraph around it is reported for the same
    licence. A short paragraph may be reported beside the line in it.

    With ``n`` bigrams in one text, the other has from ``t * n / (2 - t)`` to ``(2 - t) * n / t``.
    Windows shorter than a short notice count as if filled up with other words, and the
    version numbers of a short notice must all be there. Everything happens within a row, so
    nothing is shuffled; texts without a telling bigram of any notice are only split into words.
    Null texts have no passages. Repeated rows are each reported.
    """
    listed = known_notices(notices or NOTICES, threshold)
    telling, used = (sorted({pair for notice in listed for pair in notice[part]}) for part in ("telling", "pairs"))
    known = F.from_json(F.lit(json.dumps(listed)), _NOTICE)
    pieces = F.regexp_extract_all(F.concat(F.lit("\n"), F.col(text)), F.lit(r"^[^\p{L}\p{N}]+|[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))

    def likely(pairs: Column) -> Column:
        """The notices with enough of their bigrams in the text."""
        return _with(F.array_distinct(F.filter(pairs, lambda pair: pair.isin(used))), lambda own: F.filter(
            known, lambda notice: F.size(F.array_intersect(notice["pairs"], own)) >= notice["needed"]))

    def places(pieces: Column, words: Column, pairs: Column, known: Column) -> Column:
        windows = _groups(_windows(words, pairs, known, telling, threshold))
        return F.concat(_whole_passages(pieces, words, pairs, known, telling, threshold), F.flatten(F.transform(windows, _apart)))

    def in_text(words: Column, pairs: Column) -> Column:
        return _with(pieces, lambda pieces: _with(likely(pairs), lambda known: F.transform(
            F.flatten(F.transform(_groups(places(pieces, words, pairs, known)), _reported)),
            lambda place: F.struct(_passage(pieces, place).alias("passage"), place["licence"].alias("licence"), place["dice"].alias("dice")))))

    found = _with(_words(F.col(text)), lambda words: _with(_word_pairs(words), lambda pairs: F.when(
        F.exists(pairs, lambda pair: pair.isin(telling)), in_text(words, pairs))))
    kept = [name for name in docs.columns if name not in (text, "passage", "licence", "dice")]
    return docs.select(*kept, F.inline(found))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return find_notices(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "licence", "dice", "passage")
