"""Near-duplicate documents by SimHash, found through one-wildcard segment keys.

A fingerprint is cut into so few segments that two fingerprints within the maximum
distance differ by at most one bit in one of them. Each segment is indexed whole and once
for each of its bits left out; equality joins on those keys find all such pairs.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.texts import WORD_PATTERN, read_documents, text_function
from wordtally.session import new_run_folder

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Shingles whose bits are summed at once, to bound the memory of very long texts.
CHUNK = 1 << 16


def fingerprint_function(shingle_words: int = SHINGLE_WORDS) -> Callable[[str], tuple[int]]:
    """A function from a text to its SimHash as a signed 64-bit number.

    A-Z are lower-cased. A bit is set if it is set in over half of the XXH64 hashes (seed
    42) of the text's word shingles, repeats included. A shorter text is one shingle; a
    text without words gets zero.
    """
    word = re.compile(WORD_PATTERN.encode())
    hashed = xxhash.xxh64_intdigest

    def fingerprint(text: str) -> tuple[int]:
        words = word.findall(text.encode().lower())
        if not words:
            return (0,)
        n = max(1, len(words) - shingle_words + 1)
        counts = np.zeros(BITS, np.int64)
        for start in range(0, n, CHUNK):
            part = words[start:min(start + CHUNK, n) + shingle_words - 1]
            shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle_words, len(words))))))
            hashes = np.array([hashed(shingle, 42) for shingle in shingles], dtype="<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                    bitorder="little").sum(axis=0, dtype=np.int64)
        bits = np.packbits(2 * counts > n, bitorder="little")
        return (int(bits.view("<i8")[0]),)

    return fingerprint


def with_fingerprints(docs: DataFrame, text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` plus the bigint column ``fingerprint``; null texts count as empty."""
    make = lambda: fingerprint_function(shingle_words)
    return docs.withColumn("fingerprint", text_function(make, "value long")(text)["value"])


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: every pair of distinct fingerprints that differ in 1 to ``max_distance`` bits.

    With ``s`` segments, ``max_distance < 2 * s`` leaves one segment with at most one
    differing bit. A key with bit ``p`` left out joins fingerprints that have the bit clear
    with those that have it set, so it matches only segments that differ in just that bit;
    the whole segment's key covers equal ones.

    Every fingerprint gives dozens of keys, which size estimates leave out, so the join is
    told to sort and merge: a broadcast would gather all keys in the driver's memory.
    """
    segments = max_distance // 2 + 1
    width = BITS // segments
    fp = F.col("fingerprint")
    keyed = []
    for segment in range(segments):
        low = segment * width
        size = width if segment < segments - 1 else BITS - low
        part = F.shiftrightunsigned(fp, low)
        if size < BITS:
            part = part.bitwiseAND(F.lit((1 << size) - 1))
        keyed.append(fingerprints.select(fp, F.lit(segment).alias("segment"), part.alias("part"),
                                         F.explode(F.sequence(F.lit(0), F.lit(size))).alias("wildcard"),
                                         F.lit(size).alias("size")))
    keys = keyed[0]
    for more in keyed[1:]:
        keys = keys.union(more)
    one = F.expr("shiftleft(1L, wildcard)")
    whole = F.col("wildcard") == F.col("size")
    is_set = F.col("part").bitwiseAND(one) != 0
    key = F.when(whole, F.col("part")).otherwise(F.col("part").bitwiseAND(F.bitwise_not(one)))
    keys = keys.select("fingerprint", "segment", "wildcard", key.alias("key"), whole.alias("whole"),
                       is_set.alias("is_set"))
    on = ["segment", "wildcard", "key"]
    clear = keys.where("whole or not is_set").select(*on, F.col("fingerprint").alias("a"), "whole")
    filled = keys.where("whole or is_set").select(*on, F.col("fingerprint").alias("b"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance) & (~F.col("whole") | (F.col("a") < F.col("b")))
    return clear.hint("merge").join(filled, on).where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def group_copies(rows: DataFrame, id: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, root, first_id, component_id`` for each distinct fingerprint of ``rows``.

    ``root`` numbers the group of linked fingerprints. ``first_id`` is the smallest id with the fingerprint, ``component_id`` the smallest id
    reachable over links. Equal fingerprints collapse into one row before any join, so
    thousands of exact copies cost as much as one. Ids that are all null give null.
    """
    distinct = rows.groupBy("fingerprint").agg(F.min(id).alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(first, "root").select("fingerprint", "root", "first_id", "component_id")


def keep_one_copy(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` less all but one document of each group of near copies.

    The document with the smallest id stays; of rows that repeat its id and fingerprint,
    any one. Texts without words form one group. Columns stay as they are.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "fingerprints")
    with_fingerprints(docs.select(F.struct(*docs.columns).alias("row"), F.col(id).alias("id"), F.col(text).alias("text")),
                      "text", shingle_words).drop("text").write.parquet(folder)
    rows = spark.read.parquet(folder)
    # One fingerprint and id per group; this pair as the join key spreads equal copies.
    stays = (group_copies(rows, "id", max_distance).where("first_id <=> component_id")
             .groupBy("root").agg(F.min(F.struct("fingerprint", F.col("first_id").alias("id"))).alias("key")))
    keyed = rows.select("row", F.struct("fingerprint", "id").alias("key"))
    return keyed.join(stays, "key").dropDuplicates(["key"]).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint (hexadecimal) and the id of its group of near copies."""
    folder = new_run_folder(spark, "fingerprints")
    with_fingerprints(read_documents(spark, data_dir).select("doc_id", "text")).drop("text").write.parquet(folder)
    rows = spark.read.parquet(folder)
    return rows.join(group_copies(rows).select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
