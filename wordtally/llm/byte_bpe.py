"""Byte-level BPE over whole documents: vectorised pre-tokenisation, cached pair merging.

Texts are cut into pieces without a regular expression. Each character becomes a symbol
class, each class a transition function over the states of a small automaton, and a scan
that composes those functions gives the state before every character. Pieces start where
the automaton says so. Every distinct piece is merged once per task and then looked up.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.texts import read_documents, ship_package, small_parts

# Symbol classes of characters. An apostrophe that begins one of the contractions
# 's 't 'm 'd or 're 've 'll is told apart by the letters that follow it, and a white-space
# character by whether another kind of character follows it.
OTHER, LETTER, NUMBER, SPACE, SPACE_END, BLANK_END, SHORT, LONG = range(8)
# States: after a finished piece, in a run of letters, of numbers or of others, after a
# space that joins the next run, in white space, and one or two letters before the end of
# a contraction.
DONE, LETTERS, NUMBERS, OTHERS, JOINING, BLANKS, ONE_LEFT, TWO_LEFT = range(8)

WHITE_SPACE = [0x20, 0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
               *range(0x09, 0x0E), *range(0x2000, 0x200B)]
SHORT_ENDINGS = "stmd"
LONG_ENDINGS = ("re", "ve", "ll")
# Pieces longer than this merge through a heap, shorter ones by scanning their pairs.
SCAN_LIMIT = 48
# Entries of a task's piece cache; a full cache starts anew, which costs time only.
CACHE_PIECES = 400_000

IDS = pa.list_(pa.int32())


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at the symbol."""
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (DONE if state == ONE_LEFT else ONE_LEFT), False
        return LETTERS, state not in (LETTERS, JOINING)
    if symbol == NUMBER:
        return NUMBERS, state not in (NUMBERS, JOINING)
    if symbol == SPACE:
        return BLANKS, state != BLANKS
    if symbol == SPACE_END:
        return JOINING, True
    if symbol == BLANK_END:
        return DONE, True
    if state in (OTHERS, JOINING):
        return OTHERS, False
    return {OTHER: OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT}[symbol], True


# Letters and numbers added by Unicode 16, which Python's own tables may not know yet.
NEWER_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEWER_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA)]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, ...]:
    """Classes by code point, and the transition functions closed under composition.

    Functions are numbered; ``compose`` holds at ``f * count + g`` the one that applies ``f``
    and then ``g``. ``final[f]`` is the state
    reached from the start (state 0), ``constant[f]`` tells whether every state leads there.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            classes[code] = LETTER if kind == "L" else NUMBER
    for ranges, symbol in ((NEWER_LETTERS, LETTER), (NEWER_NUMBERS, NUMBER)):
        for first, last in ranges:
            classes[first:last + 1] = symbol
    classes[WHITE_SPACE] = SPACE
    symbols = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    functions = list(dict.fromkeys(symbols))
    for f in functions:  # grows while new compositions turn up
        functions += [h for g in symbols if (h := tuple(g[state] for state in f)) not in functions]
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([number[tuple(g[state] for state in f)] for f in functions for g in functions], np.uint16)
    return (classes, np.array([number[f] for f in symbols], np.uint16), compose,
            np.array([f[DONE] for f in functions], np.uint8), np.array([len(set(f)) == 1 for f in functions]),
            np.array([_step(state, symbol)[1] for state in range(8) for symbol in range(8)]))


def piece_starts(text: str) -> np.ndarray:
    """Positions in code points at which the pieces of a non-empty text start."""
    classes, function_of, compose, final, constant, starts = _tables()
    count = np.uint16(len(constant))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = classes[codes]
    blank = symbols == SPACE
    ends = np.flatnonzero(blank[:-1] & ~blank[1:])
    symbols[ends] = np.where(codes[ends] == 0x20, SPACE_END, BLANK_END)
    for at in np.flatnonzero(codes == ord("'")):
        after = text[at + 1:at + 3]
        if after[:1] and after[0] in SHORT_ENDINGS:
            symbols[at] = SHORT
        elif after in LONG_ENDINGS:
            symbols[at] = LONG
    # Inclusive scan by doubling, done once every function is constant: the first one is
    # made so, and the rest take in what stands before them.
    scan = function_of[symbols]
    scan[0] = compose[function_of[BLANK_END] * count + scan[0]]
    step = 1
    while step < len(scan) and not constant[scan].all():
        scan[step:] = compose[scan[:-step] * count + scan[step:]]
        step *= 2
    symbols[1:] += final[scan[:-1]] * np.uint8(8)
    return np.flatnonzero(starts[symbols])


class PieceCache(dict):
    """Token ids by piece; a piece that is not there yet is merged and kept."""

    def __init__(self, merge: Callable[[bytes], tuple[int, ...]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.merge(piece.encode())
        if len(self) >= CACHE_PIECES:
            self.clear()
        if len(piece) <= SCAN_LIMIT:
            self[piece] = ids
        return ids


class ByteBPE:
    """Encodes texts to token ids and decodes ids to bytes, given tokens by rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = dict(map(reversed, self.ranks.items()))
        self.cache = PieceCache(self.merge)

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece: the adjacent pair of lowest rank merges first, leftmost on ties."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > SCAN_LIMIT:
            return self._merge_long(piece)
        get, none = ranks.get, len(ranks)
        cuts = list(range(len(piece) + 1))
        pairs = [get(piece[i:i + 2], none) for i in cuts[:-2]]
        while (lowest := min(pairs, default=none)) < none:
            at = pairs.index(lowest)
            del cuts[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = get(piece[cuts[at]:cuts[at + 2]], none)
            if at:
                pairs[at - 1] = get(piece[cuts[at - 1]:cuts[at + 1]], none)
        return tuple([ranks[piece[start:end]] for start, end in zip(cuts, cuts[1:])])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same result in time n log n: pairs wait in a heap, parts know their neighbours."""
        ranks, size = self.ranks, len(piece)
        end = list(range(1, size + 1))  # end of the part that starts here; 0 once merged away
        previous = list(range(-1, size - 1))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if not middle or middle >= size or end[middle] != stop:
                continue  # one of its parts has changed since
            end[start], end[middle] = stop, 0
            if stop < size:
                previous[stop] = start
                if (rank := ranks.get(piece[start:end[stop]])) is not None:
                    heapq.heappush(heap, (rank, start, end[stop]))
            if start and (rank := ranks.get(piece[previous[start]:stop])) is not None:
                heapq.heappush(heap, (rank, previous[start], stop))
        return tuple(ranks[piece[i:end[i]]] for i in range(size) if end[i])

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if not text:
            return []
        starts = piece_starts(text).tolist()
        pieces = [text[start:end] for start, end in zip(starts, [*starts[1:], None])]
        return list(chain.from_iterable(map(self.cache.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(name: str) -> ByteBPE:
    return ByteBPE(SparkFiles.get(name))


def _ship(spark: SparkSession, ranks_path: str) -> str:
    """Send the rank file to every executor; the name under which tasks find it."""
    ship_package()
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def encoder(spark: SparkSession, ranks_path: str) -> Callable[..., Column]:
    """A column function from texts to ``array<int>`` of token ids; null counts as empty."""
    name = _ship(spark, ranks_path)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(name)
        for part in small_parts(batches):
            yield pa.array([codec.encode(text.as_py() or "") for text in part], IDS)

    return F.arrow_udf(encode, "array<int>").asNondeterministic()


def decoder(spark: SparkSession, ranks_path: str) -> Callable[..., Column]:
    """A column function from arrays of token ids to the bytes they stand for; null gives none."""
    name = _ship(spark, ranks_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(name)
        for part in small_parts(batches):
            yield pa.array([codec.decode(ids.as_py() or []) for ids in part], pa.binary())

    return F.arrow_udf(decode, "binary").asNondeterministic()


def round_trip(spark: SparkSession, ranks_path: str) -> Callable[..., Column]:
    """A column function from texts to ``token_ids`` and the bytes ``decoded`` from them.

    It does the work of both functions above in one Python process per task, not two.
    """
    name = _ship(spark, ranks_path)

    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(name)
        for part in small_parts(batches):
            ids = [codec.encode(text.as_py() or "") for text in part]
            decoded = pa.array(map(codec.decode, ids), pa.binary())
            yield pa.StructArray.from_arrays([pa.array(ids, IDS), decoded], ["token_ids", "decoded"])

    return F.arrow_udf(there_and_back, "token_ids array<int>, decoded binary").asNondeterministic()


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids`` and ``n_tokens``; columns of these names are replaced."""
    ids = docs.withColumn("token_ids", encoder(docs.sparkSession, ranks_path)(text))
    return ids.withColumn("n_tokens", F.size("token_ids").cast("long"))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them.

    ``ranks_path`` defaults to the multilingual rank file in the folder ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    trips = read_documents(spark, data_dir).select("doc_id", round_trip(spark, path)("text").alias("trip"))
    ids = F.col("trip.token_ids")
    return trips.select("doc_id", F.size(ids).cast("long").alias("n_tokens"), ids_digest(ids).alias("ids_sha256"),
                        F.sha2("trip.decoded", 256).alias("decoded_sha256"))
