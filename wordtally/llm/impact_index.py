"""Exact top-k inner products through an impact-ordered index, a score level at a time.

A block of vectors is indexed by impact: the postings of a level are the components whose
size has the same number of binary digits. A search adds up the levels from the largest
impacts down. After each level, what is left of a vector bounds how far its score can still
move. The search stops once that bound proves that few vectors can be among the best, and
scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.texts import ship_package
from wordtally.session import table_path

SCALE = 64
# Rows per block of candidates and of queries; they bound the memory of a task.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
BATCH = 128
# A query is settled once no more than this many vectors per wanted result can be members.
MEMBERS_PER_RESULT = 8


def quantise(vectors: pa.Array) -> np.ndarray:
    """``floor(64 * x)`` of every component, as rows of a matrix; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    matrix = np.zeros((len(vectors), max(lengths, default=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


class ImpactIndex:
    """Vectors of whole numbers, split into levels of falling impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        digits = np.frexp(np.abs(vectors))[1]
        self.levels, rest = [], vectors.copy()
        for level in np.unique(digits[vectors != 0])[::-1]:
            part = np.where(digits == level, vectors, 0)
            rest = rest - part
            self.levels.append((part.T.copy(), np.sqrt((rest * rest).sum(axis=1))))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, rows and exact scores of every vector that may be among its ``k`` best.

        ``own`` is true where a vector is the query itself and must not count. Ties with the
        k-th score are all included.
        """
        queries = np.pad(queries, ((0, 0), (0, max(0, self.vectors.shape[1] - queries.shape[1]))))[:, :self.vectors.shape[1]]
        partial = np.where(own, -np.inf, 0.0)
        found: list = [None] * len(queries)
        open_ = np.arange(len(queries))
        norms = np.sqrt((queries * queries).sum(axis=1))
        k = min(k, partial.shape[1])
        for number, (postings, rest) in enumerate(self.levels or [(np.zeros(self.vectors.T.shape), np.zeros(len(self.vectors)))]):
            partial = partial + queries[open_] @ postings
            # Cauchy-Schwarz, with room for rounding.
            slack = norms[open_, None] * rest * (1 + 1e-9)
            sure = np.partition(partial - slack, -k, axis=1)[:, -k]
            possible = partial + slack >= sure[:, None] - 1e-6
            last = number >= len(self.levels) - 1
            settled = last | (possible.sum(axis=1) <= k * MEMBERS_PER_RESULT)
            for row in np.flatnonzero(settled):
                members = np.flatnonzero(possible[row] & (partial[row] > -np.inf))
                found[open_[row]] = members, self.vectors[members] @ queries[open_[row]]
            open_, partial = open_[~settled], partial[~settled]
            if not len(open_):
                break
        return found


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` vectors with the highest scores.

    Scores are inner products of ``floor(64 * x)``; ties go to the smaller id. ``queries`` are
    rows of ``vectors``, and each leaves out its own row. Rows that repeat an id are told
    apart by ``copy``. Rows take no part if the id or vector is null or a component is null,
    infinite or not a number. Blocks of queries meet blocks of vectors; a task holds one of
    each and returns little more than ``k`` rows per query.
    """
    ship_package()
    valid = F.col(id).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    copy = F.row_number().over(Window.partitionBy("id").orderBy("vector"))
    rows, asked = (table.where(valid).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
                   .withColumn("copy", copy) for table in (vectors, queries))
    row_blocks, query_blocks = (-(-table.count() // size) or 1 for table, size in ((rows, BLOCK_ROWS), (asked, QUERY_ROWS)))
    block = lambda count: F.pmod(F.xxhash64("id", "copy"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    left = rows.select("*", block(row_blocks).alias("rows"), every(query_blocks).alias("asked"))
    right = asked.select("*", every(row_blocks).alias("rows"), block(query_blocks).alias("asked"))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        own, wanted = own.combine_chunks(), wanted.combine_chunks()
        columns: list[list] = [[], [], [], []]
        if len(own) and len(wanted):
            ids, copies = own["id"].to_numpy(), own["copy"].to_numpy()
            index = ImpactIndex(quantise(own["vector"].combine_chunks()))
            asked_ids, asked_copies = wanted["id"].to_numpy(), wanted["copy"].to_numpy()
            points = quantise(wanted["vector"].combine_chunks())
            for start in range(0, len(points), BATCH):
                part = slice(start, start + BATCH)
                same = (asked_ids[part, None] == ids) & (asked_copies[part, None] == copies)
                for row, (members, scores) in enumerate(index.search(points[part], same, k), start):
                    best = np.lexsort((ids[members], -scores))[:k]
                    for column, values in zip(columns, (np.full(len(best), asked_ids[row]), np.full(len(best), asked_copies[row]),
                                                        ids[members][best], scores[best].astype(np.int64))):
                        column.append(values)
        names = ("query_id", "copy", "vec_id", "score")
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *column]) for name, column in zip(names, columns)})

    found = (left.groupBy("rows", "asked").cogroup(right.groupBy("rows", "asked"))
             .applyInArrow(search, "query_id long, copy long, vec_id long, score long"))
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score", "copy"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th stored vector among all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
