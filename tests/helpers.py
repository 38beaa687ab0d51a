"""Small helpers shared by the tests."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq


def rows(df, order=None):
    """Collected rows as plain tuples, sorted unless ``order`` keeps Spark's order."""
    out = [tuple(r) for r in df.collect()]
    return out if order == "keep" else sorted(out, key=lambda t: tuple((v is None, v) for v in t))


def write_batches(folder: str, tables: list[pa.Table]) -> None:
    """Write one Parquet file per table with rising modification times, so a file stream
    reads them in the given order."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, table in enumerate(tables):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))
