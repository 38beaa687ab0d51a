"""SimHash groups against a brute-force comparison of all fingerprints."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.near_copies import (
    document_copies,
    fingerprint_function,
    group_copies,
    keep_one_copy,
    linked_fingerprints,
)


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^ \t\n\v\f\r]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64)) if hashes else 0


def plain_components(numbers, distance=3):
    root = {n: n for n in numbers}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in numbers:
        for b in numbers:
            if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance:
                ra, rb = find(a), find(b)
                root[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in numbers}


def test_fingerprints_match_a_plain_count():
    fingerprint = fingerprint_function()
    for text in ["", " \n", "One", "one two", "A b C", "É é Σ σ word", "a b c d e f g a b c", "x y " * 50]:
        assert fingerprint(text)[0] % 2 ** 64 == plain_fingerprint(text), text


def test_links_are_all_pairs_within_the_distance(spark):
    random.seed(3)
    numbers = {0, -1}
    for _ in range(40):
        base = random.getrandbits(64)
        numbers |= {(base ^ sum(1 << b for b in random.sample(range(64), k))) - 2 ** 63 for k in (0, 1, 2, 3, 4)}
    df = spark.createDataFrame([(n,) for n in numbers], "fingerprint long")
    for distance in (0, 1, 3, 5):
        want = {(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= distance}
        assert {tuple(r) for r in linked_fingerprints(df, distance).collect()} == want


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    linked_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_take_the_smallest_id_reachable(spark):
    numbers = [0b0, 0b111, 0b111111, 1 << 40, (1 << 40) | 1, 5 << 50]
    rows = [(10 - i, n) for i, n in enumerate(numbers)] + [(50, 0), (51, 0)]
    found = {r.fingerprint: r.component_id for r in group_copies(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()}
    roots = plain_components(numbers)
    for number in numbers:
        assert found[number] == min(i for i, n in rows if roots[n] == roots[number])


def test_one_copy_stays_whatever_the_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, "a"), (2, text, "b"), (2, text, "b"), (9, text + " end", "c"), (None, "alone and other words", "d"),
            (7, None, "e"), (8, "", "f"), (5, "entirely different words in this one", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.fingerprint) for r in kept.collect()), key=str)
    assert found == sorted([(2, "b"), (None, "d"), (7, "e"), (5, "g")], key=str)
    assert keep_one_copy(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t or "") for i, t in texts.items()}
    roots = plain_components(set(prints.values()))
    first = {}
    for i in sorted(prints):
        first.setdefault(roots[prints[i]], i)
    found = document_copies(spark, folder).withColumn("doc_id", F.col("doc_id")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", first[roots[p]]) for i, p in prints.items()}
