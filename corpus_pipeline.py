"""Prepare the stored documents for training a language model, stage by stage.

Toxic documents go, one document of each group of near copies stays, personal data is
masked, sources are mixed to their target weights, and what remains is encoded as tokens.
Each stage's result is written to the shared folder and read again, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm import byte_bpe, near_copies, personal_spans, source_mix, toxic_clauses
from wordtally.llm.texts import read_documents
from wordtally.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a grammar fitted to the stored labels."""
    grammar = toxic_clauses.fit_stored(spark, docs, sf_dir)
    return toxic_clauses.with_toxicity(docs, grammar).where("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_copy(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their personal data masked and ``n_chars`` brought up to date."""
    return personal_spans.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that the mix takes, in the order of its schedule."""
    return source_mix.mix_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, by the rank file in the folder ``TOKENIZER_DIR``.

    ``position`` is each one's place in the stored table it is read from: sorted by it, the
    tokens stand in the order of the mix, whatever order the files are read in.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    docs = docs.select("*", (F.shiftleft(F.coalesce(file, F.lit(0)), 40) + F.col("_metadata.row_index")).alias("position"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_documents(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the stored documents; the result of the last one."""
    docs = read_documents(spark, sf_dir)
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
