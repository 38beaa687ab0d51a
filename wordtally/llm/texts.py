"""Shared helpers: the word rule, and Arrow functions over whole texts."""

from __future__ import annotations

import re
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wordtally.session import table_path

# A word is a run of characters other than space, tab, line feed, vertical tab, form
# feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


@lru_cache
def _ship_package(application: str) -> None:
    package = Path(__file__).parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


def ship_package() -> None:
    """Give the executors this package, once per application, as their Python functions import it."""
    _ship_package(SparkSession.getActiveSession().sparkContext.applicationId)


def small_parts(batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """Arrow batches cut into parts, so that results leave the Python process as they are made."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_function(make: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[..., Column]:
    """A column function that applies a Python function to each whole text.

    ``make`` runs once per task and returns the function ``text -> tuple`` whose items
    follow the fields of ``schema``. A null text arrives as the empty string, a struct of
    columns as a dictionary. Texts are
    taken from their Arrow batch one at a time, and memory holds few results beside it.
    The column counts as non-deterministic only to stop the optimizer from evaluating it
    twice when a filter uses it.
    """
    ship_package()
    kind = to_arrow_type(T.DataType.fromDDL(schema))
    names = [field.name for field in kind]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for part in small_parts(batches):
            yield pa.array([dict(zip(names, function(text.as_py() or ""))) for text in part], kind)

    return F.arrow_udf(run, schema).asNondeterministic()
