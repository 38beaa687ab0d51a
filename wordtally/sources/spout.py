"""Word spout tuples: stored emissions, their replay, and a cyclic word source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sources.files import file_stream

SPOUT_SCHEMA = "seq bigint, word string, emitted_at timestamp"

# The words the spout emits, in cycle order.
CYCLE_WORDS = ("dog", "cat", "zebra", "elephant")


def read_spout_table(spark: SparkSession, path: str) -> DataFrame:
    """Stored spout emissions ``seq, word, emitted_at``."""
    return spark.read.schema(SPOUT_SCHEMA).parquet(path)


def spout_file_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored spout emissions as a stream."""
    return file_stream(spark, path, SPOUT_SCHEMA, max_files_per_trigger=max_files_per_trigger)


def cycle_word(seq: Column | str, words: tuple[str, ...] = CYCLE_WORDS) -> Column:
    """The word a repeating cycle gives emission number ``seq`` (element seq mod n, from 0)."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    index = (F.pmod(seq, F.lit(len(words))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(w) for w in words]), index)


def cyclic_source(ids: DataFrame, seq_col: str = "seq",
                  words: tuple[str, ...] = CYCLE_WORDS) -> DataFrame:
    """Project any sequence column onto the word cycle: ``seq, word``.

    Works on a table or a stream (for example the ``rate`` source's ``value``).
    """
    return ids.select(F.col(seq_col).cast("bigint").alias("seq"),
                      cycle_word(seq_col, words).alias("word"))
