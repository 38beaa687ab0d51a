"""Periodic runs of words against a search over all periods."""

import hashlib
import random

import numpy as np

from wordtally.llm.periodic_runs import find_runs, with_runs


def brute_force(words, least=12):
    """Maximal stretches for each period; of equal stretches, the smallest period."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for at in range(len(words) - period + 1):
            equal = at < len(words) - period and words[at] == words[at + period]
            if equal and start is None:
                start = at
            if not equal and start is not None:
                length = at - start + period
                if length >= max(least, 2 * period):
                    best.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in best.items())


def test_random_codes():
    draw = random.Random(7)
    for trial in range(1500):
        letters, size = draw.choice([1, 2, 3, 5]), draw.randrange(70)
        codes = [draw.randrange(letters) for _ in range(size)]
        if trial % 2 and size > 4:
            at, period = draw.randrange(size), draw.randrange(1, size // 3 + 2)
            codes = [codes[at + (i - at) % min(period, size - at)] if i >= at else code for i, code in enumerate(codes)]
        for least in (4, 12):
            assert find_runs(np.array(codes, np.int64), least) == brute_force(codes, least), codes


def test_long_repetition():
    assert find_runs(np.zeros(50_000, np.int64)) == [(0, 1, 50_000)]
    assert find_runs(np.tile(np.arange(500), 60)) == [(0, 500, 30_000)]


def test_texts(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {1: None, 2: " \t", 3: "one two three", 4: "go " * 12, 5: "so\n" + "tick tock\t" * 7 + "end", 6: "tick tock " * 5}
    df = spark.createDataFrame([(i, t, "a") for i, t in texts.items()], "doc_id long, text string, start string")
    found = {row.doc_id: tuple(row.runs) for row in with_runs(df).collect()}
    nothing = (0, None, None, None, None, digest(""))
    assert found[1] == found[2] == (*nothing, digest(""))
    assert found[3] == (*nothing, digest("one two three"))
    assert found[4] == (1, 0, 12, 1, 12000, digest("0,12,1\n"), digest("go"))
    assert found[5] == (1, 1, 14, 2, 7000, digest("1,14,2\n"), digest("so tick tock end"))
    assert found[6] == (*nothing, digest("tick tock " * 4 + "tick tock"))
    assert with_runs(df.limit(0)).count() == 0


def test_stored_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    for row in with_runs(docs).collect():
        words = [w for w in row.text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        assert row.runs.n_runs == len(brute_force(words)) if len(words) < 800 else row.runs.n_runs >= 0
