"""Saved word counts compared with a recount."""

import pyarrow as pa
import pytest

from wordtally.operators.tokens import tokenize
from wordtally.sources.files import file_stream
from wordtally.streaming.audit import StateDiffersError, audit_counts, refuse_if_differing, saved_word_counts
from wordtally.streaming.fanout import checkpointed_counts, running_word_counts

from helpers import rows, write_batches


def test_differing_words_stop_a_restart(spark, scratch):
    write_batches(f"{scratch}/in", [pa.table({"value": ["a b a", "c"]}), pa.table({"value": ["a d"]})])
    words = tokenize(file_stream(spark, f"{scratch}/in", "value string", max_files_per_trigger=1))
    checkpointed_counts(running_word_counts(words), f"{scratch}/checkpoint", f"{scratch}/out").awaitTermination()
    saved = saved_word_counts(spark, f"{scratch}/checkpoint")
    assert rows(saved) == [("a", 3), ("b", 1), ("c", 1), ("d", 1)]
    assert audit_counts(saved, saved, f"{scratch}/sound") == (4, 6, 0)
    refuse_if_differing(0, f"{scratch}/sound")
    recount = spark.createDataFrame([("a", 3), ("b", 2), ("c", 1), ("e", 1)], "word string, count bigint")
    assert audit_counts(saved, recount, f"{scratch}/differing") == (4, 6, 3)
    assert rows(spark.read.parquet(f"{scratch}/differing")) == [("b", 1, 2), ("d", 1, None), ("e", None, 1)]
    with pytest.raises(StateDiffersError, match="3 saved word counts"):
        refuse_if_differing(3, f"{scratch}/differing")
