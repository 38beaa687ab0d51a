"""Removes passages that documents share with earlier ones, found in suffix arrays.

Every string of ``LENGTH`` bytes is filed under its smallest hash of ``PIECE`` bytes, so equal
strings meet wherever they stand. Neighbouring strings under one key travel as one stretch
of text, and only if several documents hold that key. Tasks sort the suffixes of the
stretches they receive by induction; common prefixes then show which strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.suffix_arrays import common_prefixes, suffix_array
from wordtally.llm.texts import read_documents, ship_package, small_parts, text_function

LENGTH = 50
PIECE = 16
# Bytes of stretches whose suffixes are sorted at once.
CHUNK = 1 << 19
# Strings under a key with more stretches than this travel one by one, each under its own hash,
# so that no task has to hold the many different surroundings of a common phrase.
COMMON = 50_000
# Keys keep 48 bits to save shuffled bytes. Unequal strings may share one: it only brings them together.
KEY_BITS = np.uint64((1 << 48) - 1)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, built from those of half the length."""
    if length == 1:
        return (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    first, last = _hashes(data, length // 2), _hashes(data, length - length // 2) if length % 2 else None
    last = first if last is None else last
    size = len(data) - length + 1
    mixed = (first[:size] ^ (first[:size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + last[length // 2:]
    return mixed ^ (mixed >> np.uint64(32))


def stretches(text: bytes, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``keys, starts, stops, filed`` of the stretches of ``text``, which together hold its strings.

    ``filed`` is the smallest hash in the stretch's strings. It is the key as well, unless it
    is one of ``common``.
    """
    if len(text) < LENGTH:
        return (np.empty(0, np.int64),) * 4
    data = np.frombuffer(text, np.uint8)
    least, size, width = _hashes(data, PIECE), 1, LENGTH - PIECE + 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    filed = keys = (least & KEY_BITS).view(np.int64)
    if common is not None and len(common):
        keys = np.where(np.isin(filed, common), (_hashes(data, LENGTH) & KEY_BITS).view(np.int64), filed)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], starts, np.append(starts[1:], len(keys)) + LENGTH - 1, filed[starts]


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, id`` of every stretch."""
    for part in small_parts(batches):
        keys = [stretches(text.as_buffer())[0] for text in part["text"].cast(pa.binary())]
        yield pa.record_batch({"key": np.concatenate(keys), "id": part["id"].take(np.repeat(np.arange(len(part)), list(map(len, keys))))})


def _bodies_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, body, id, version, start`` of the stretches whose keys several documents hold."""
    for part in small_parts(batches, 64):
        found = [[], [], []]
        for text, shared, common in zip(part["text"].cast(pa.binary()).to_pylist(), part["shared"], part["common"]):
            keys, starts, stops, filed = stretches(text, common.values.to_numpy())
            wanted = np.isin(filed, shared.values.to_numpy())
            keys, starts, stops = keys[wanted], starts[wanted], stops[wanted]
            for column, values in zip(found, (keys, starts, [text[a:b] for a, b in zip(starts.tolist(), stops.tolist())])):
                column.append(values)
        text = np.repeat(np.arange(len(part)), list(map(len, found[0])))
        yield pa.record_batch({"key": np.concatenate(found[0]), "body": pa.array(sum(found[2], []), pa.binary()),
                               "id": part["id"].take(text), "version": part["version"].take(text),
                               "start": np.concatenate(found[1])})


def _covered(rows: pa.Table) -> pa.RecordBatch:
    """Spans of ``rows`` whose strings also start in a row with a smaller id.

    ``rows`` are ordered by key, body and id; those with one body have one id. A body alone
    under its key shares nothing with others.
    """
    rows = rows.combine_chunks()
    keys, bodies = rows["key"].to_numpy(), rows["body"].combine_chunks()
    same = (keys[1:] == keys[:-1]) & ~pc.equal(bodies[1:], bodies[:-1]).to_numpy(zero_copy_only=False)
    compared = np.isin(keys, keys[1:][same])
    if not compared.any():
        return pa.record_batch({name: np.empty(0, np.int64) for name in ("id", "version", "start", "stop")})
    rows = rows.filter(pa.array(compared)).combine_chunks()
    keys, bodies = rows["key"].to_numpy(), rows["body"].combine_chunks()
    new = np.append(True, (keys[1:] != keys[:-1]) | ~pc.equal(bodies[1:], bodies[:-1]).to_numpy(zero_copy_only=False))
    number = np.cumsum(new) - 1
    # Code 0 parts the bodies; bytes are codes from 1.
    joined = b"".join(bodies.filter(pa.array(new)).to_pylist())
    sizes = pc.binary_length(bodies).to_numpy()[new]
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    codes = np.zeros(len(owner), np.int16)
    ends = np.cumsum(sizes + 1) - 1
    letters = np.ones(len(owner), bool)
    letters[ends] = False
    codes[letters] = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    order = suffix_array(codes)
    prefix = common_prefixes(codes, order, barrier=0)
    # Suffixes in a row that have a whole string in common form a class.
    first = np.flatnonzero(prefix[order] < LENGTH)
    ids = rows["id"].to_numpy()[new][owner]
    earliest = np.empty(len(codes), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(order))))
    removed = np.append(earliest < ids, False)
    begins = np.flatnonzero(removed & ~np.append(False, removed[:-1]))
    stops = np.flatnonzero(removed[:-1] & ~removed[1:]) + LENGTH
    # Every row of a body takes all of the body's spans.
    copies, offset = np.bincount(number), np.flatnonzero(new)
    body = owner[begins]
    span = np.repeat(np.arange(len(begins)), copies[body])
    row = offset[body[span]] + np.arange(len(span)) - np.repeat(np.cumsum(copies[body]) - copies[body], copies[body])
    origin = rows["start"].to_numpy()[row] - (ends - sizes)[body[span]]
    return pa.record_batch({"id": rows["id"].to_numpy()[row], "version": rows["version"].to_numpy()[row],
                            "start": origin + begins[span], "stop": origin + stops[span]})


def _spans_of(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove from the stretches, which come ordered by key, body and id.

    A body that an earlier row has too is removed whole. Only first rows are kept until their
    suffixes are sorted, together with those of all other bodies under their key.
    """
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
        same = (keys[1:] == keys[:-1]) & pc.equal(batch["body"][1:], batch["body"][:-1]).to_numpy(zero_copy_only=False)
        new = np.append(last is None or last[:2] != (keys[0], batch["body"][0]), ~same)
        group = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        first = np.where(group < 0, last[2] if last else 0, ids[group])
        last = keys[-1], batch["body"][-1], first[-1]
        later = pa.array(ids > first)
        copies = batch.filter(later)
        if len(copies):
            yield pa.record_batch({"id": copies["id"], "version": copies["version"], "start": copies["start"],
                                   "stop": pc.add(copies["start"], pc.binary_length(copies["body"]).cast(pa.int64()))})
        waiting.append(pa.table(batch.filter(pc.invert(later))))
        if sum(pc.sum(pc.binary_length(part["body"])).as_py() or 0 for part in waiting) >= chunk:
            rows = pa.concat_tables(waiting)
            open_ = pc.equal(rows["key"], keys[-1])
            closed = rows.filter(pc.invert(open_))
            if len(closed):
                yield _covered(closed)
                waiting = [rows.filter(open_)]
    if sum(map(len, waiting)):
        yield _covered(pa.concat_tables(waiting))


def _cut(row: dict) -> tuple[int, int, int, str]:
    """Length, removed bytes, their runs and the digest of the rest, for one text and its spans."""
    text = row["text"].encode()
    if row["copied"] and len(text) >= LENGTH:
        return len(text), len(text), 1, hashlib.sha256().hexdigest()
    own = np.array(row["versions"] or (), np.int64) == row["version"]
    if not own.any():
        return len(text), 0, 0, hashlib.sha256(text).hexdigest()
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, np.array(row["start"])[own], 1)
    np.add.at(depth, np.array(row["stop"])[own], -1)
    removed = np.cumsum(depth)[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(text), int(removed.sum()), runs, hashlib.sha256(kept).hexdigest()


def without_shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", common: int = COMMON,
                            chunk: int = CHUNK) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each document, as UTF-8 bytes.

    A byte is removed if a string of 50 bytes that covers it also starts in a document with a
    smaller id. Null texts count as empty, null ids as the largest. Rows that repeat an id
    never remove text from each other. Documents equal to an earlier one as a whole are set
    aside first, so thousands of copies cost as much as one. ``common`` and ``chunk`` bound
    what a task holds at once and don't change the result.
    """
    ship_package()
    last = (1 << 63) - 1
    every = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(last)).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    version = F.xxhash64("text").alias("version")
    # Every later join is on the id alone, so the texts are shuffled once.
    rows = every.repartition("id")

    # Texts that repeat an id are numbered, nearly all 1: hashes in their place would not compress.
    digests = every.select("id", version, F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"))
    known = (digests.join(first, "digest").groupBy("id")
             .agg(F.array_sort(F.collect_set("version")).alias("versions"),
                  F.collect_set(F.when(F.col("id") > F.col("first"), F.col("version"))).alias("copies")))
    marked = rows.join(known, "id").select(
        "id", "text", F.array_position("versions", F.xxhash64("text")).alias("version"),
        F.array_contains("copies", F.xxhash64("text")).alias("copied"))

    originals = marked.where("not copied").select("id", "version", "text")
    keys = (originals.select("id", "text").mapInArrow(_keys_of, "key long, id long")
            .where("key is not null and id is not null").repartition("key"))
    shared = (keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("uses"))
              .where("least < most").select("key", F.when(F.col("uses") > common, F.col("key")).alias("common")))
    per_text = keys.join(shared, "key").groupBy("id").agg(F.collect_set("key").alias("shared"), F.collect_set("common").alias("common"))
    bodies = originals.join(per_text, "id").mapInArrow(_bodies_of, "key long, body binary, id long, version long, start long")
    spans = (bodies.repartition("key").sortWithinPartitions("key", "body", "id")
             .mapInArrow(partial(_spans_of, chunk=chunk), "id long, version long, start long, stop long"))
    per_text = spans.groupBy("id").agg(*(F.collect_list(column).alias(column) for column in ("version", "start", "stop")))
    cut = text_function(lambda: _cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return (marked.join(per_text.withColumnRenamed("version", "versions"), "id", "left")
            .select(F.when(F.col("id") < last, F.col("id")).alias(id),
                    cut(F.struct("text", "copied", "version", "versions", "start", "stop")).alias("cut")).select(id, "cut.*"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with what is left of it once passages of earlier documents are gone."""
    return without_shared_passages(read_documents(spark, data_dir))
