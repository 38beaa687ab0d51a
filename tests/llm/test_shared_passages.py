"""Removed passages against a dictionary of all strings."""

import hashlib
import random

import pytest

from wordtally.llm.shared_passages import documents_without_repeats, without_shared_passages

SIZE = 50


def brute_force(docs):
    """``docs`` are (id, text); a null id comes last."""
    rank = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - SIZE + 1):
            string = data[at:at + SIZE]
            first[string] = min(first.get(string, rank(i)), rank(i))
    out = []
    for i, text in docs:
        data = (text or "").encode()
        removed = [False] * len(data)
        for at in range(len(data) - SIZE + 1):
            if first[data[at:at + SIZE]] < rank(i):
                removed[at:at + SIZE] = [True] * SIZE
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        runs = sum(gone and not (at and removed[at - 1]) for at, gone in enumerate(removed))
        out.append((i, len(data), sum(removed), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def invented_documents():
    """Texts made up for the test: shared passages at any offset, copies, repeats and odd rows."""
    draw = random.Random(4)
    words = lambda n: " ".join(draw.choice(["ash", "birch", "cedar", "élan", "fir", "grove", "漢字", "oak"]) + str(draw.randrange(90)) for _ in range(n))
    passages = [words(n) for n in (6, 8, 9, 12, 40)]
    docs = []
    for i in range(120):
        parts = [words(draw.randrange(12)) for _ in range(3)]
        text = parts[0] + draw.choice(passages)[draw.randrange(4):] + parts[1] + draw.choice(passages) + parts[2]
        docs.append((i * 7 % 120, text))
    docs += [(200 + i, docs[3][1]) for i in range(30)] + [(300, "x" * 400), (301, "y" + "x" * 60), (302, "ab" * 100), (303, "ba" * 30)]
    return docs + [(400, None), (401, ""), (402, "short"), (3, docs[5][1] + "!"), (3, docs[5][1] + "!"), (None, docs[9][1][5:]), (None, "short")]


@pytest.mark.parametrize("common, chunk", [(50_000, 1 << 19), (10, 300)])
def test_invented_documents(spark, common, chunk):
    docs = invented_documents()
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_spans int")
    assert result(without_shared_passages(df.repartition(4), common=common, chunk=chunk)) == brute_force(docs)


def test_no_documents(spark):
    assert without_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert result(documents_without_repeats(spark, folder)) == brute_force(docs)
