"""Topic records: one topic, each delivery once, decoded or quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import decode_utf8, utf8_ok
from wordtally.sources.topic import WORD_TOPIC

RECORD_KEY = ["partition", "offset"]


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row of each key.

    Planned as a window limited to one row per key: each task first drops the copies
    it holds itself, then one shuffle on the key brings the rest together. Unlike
    ``dropDuplicates`` it needs no aggregation buffer, which for binary payloads falls
    back to a slower sort-based aggregate.
    """
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def topic_records(messages: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """Records of ``topic``, a (partition, offset) delivered several times kept once.

    Copies of a delivery are equal in every column, so any copy stands for the record.
    The topic filter reaches the Parquet scan; the de-duplication hashes on
    (partition, offset), which spreads evenly however the topic's partitions are skewed.
    """
    return one_per_key(messages.where(F.col("topic") == topic), RECORD_KEY)


def is_clean() -> Column:
    """Key and value are both NULL or well-formed UTF-8."""
    return utf8_ok("key") & utf8_ok("value")


def clean_records(messages: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """Records of ``topic`` whose key and value decode as UTF-8, each once.

    Validity is a property of the bytes, equal across copies, so the check runs before
    the de-duplication and less data is shuffled.
    """
    return topic_records(messages.where(is_clean()), topic)


def quarantined_records(messages: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """Records of ``topic`` that cannot be decoded: ``partition, offset, value`` as bytes."""
    return topic_records(messages.where(~is_clean()), topic).select("partition", "offset", "value")


def decode_key_value(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode key and value from UTF-8 bytes to text and drop the other source columns."""
    return records.select(*keep, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def decoded_messages(messages: DataFrame, topic: str = WORD_TOPIC) -> DataFrame:
    """``partition, offset, key, value`` of the clean records of ``topic``."""
    return decode_key_value(clean_records(messages, topic))


def decode_with_quarantine(messages: DataFrame, quarantine: str, topic: str = WORD_TOPIC) -> DataFrame:
    """Write the records of ``topic`` that are not UTF-8 to the Parquet table
    ``quarantine`` and return the decoded rest (``partition, offset, key, value``)."""
    quarantined_records(messages, topic).write.mode("overwrite").parquet(quarantine)
    return decoded_messages(messages, topic)
