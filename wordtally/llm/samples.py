"""Bounded, repeatable samples of rows to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_checksum(id: str = "doc_id") -> Column:
    """CRC-32 of an id written as text, by which rows are held out; null for a null id."""
    return F.crc32(F.col(id).cast("string"))


def sample_per_class(rows: DataFrame, id: str, label: str, size: int) -> DataFrame:
    """``id, label`` of about ``size`` rows for each label, or of all if there are fewer.

    A hash of the id decides, so each row is judged where it is. Rows with a null id or
    label are left out. The counts that are broadcast have one row per label.
    """
    known = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(id, label)
    counts = known.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id).cast("string")), F.lit(1 << 40)) / (1 << 40)
    return known.join(F.broadcast(counts), label).where(place * F.col("_rows") < size).select(id, label)
