"""Languages of a document as a mixture, inferred by expectation-maximisation.

Character trigrams give each word a likelihood under every learned language. For each
document, expectation-maximisation estimates the share of each language, and a penalised
likelihood decides how many languages the document is said to hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.samples import id_checksum, sample_per_class
from wordtally.llm.texts import read_documents, ship_package, text_function

BINS = 1 << 16
# About so many documents per language are used to count trigrams.
SAMPLE_DOCUMENTS = 1500
SMOOTHING = 0.5
ITERATIONS = 12
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class LanguageModel:
    """Log probabilities of hashed trigrams, one column per language."""

    languages: list[str]
    log_probs: np.ndarray


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-cased letters of a text, and where each word's begin.

    Both are empty for a text without letters.
    """
    letters = _NOT_LETTERS.sub(" ", text.lower()).strip()
    # Fractions, superscripts and numerals like Ⅳ are no letters either.
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed >> np.uint32(16)).astype(np.intp), np.flatnonzero(codes[:-2] == 32)


def fit(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
        sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit the model on a bounded sample of about ``sample_documents`` per language.

    Trigrams are counted on the executors; the driver receives at most ``BINS`` counts per
    language. Rows with a null id, text or language are not used.
    """
    ship_package()
    chosen = sample_per_class(docs, id, lang, sample_documents).select(id).distinct()
    sample = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(id, F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(name.as_py(), np.zeros(BINS, np.int64))
                total += np.bincount(trigrams(body.as_py())[0], minlength=BINS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "bin": seen, "n": total[seen]})

    counts = (sample.join(F.broadcast(chosen), id, "left_semi").select("lang", "text")
              .mapInArrow(count, "lang string, bin long, n long")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((BINS, len(languages)), SMOOTHING)
    table[counts["bin"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares of the columns by expectation-maximisation, and the log-likelihood."""
    share = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(ITERATIONS):
        share = share * (likelihoods / (likelihoods @ share)[:, None]).mean(axis=0)
    return share, float(np.log(likelihoods @ share).sum())


def infer(model: LanguageModel, text: str) -> tuple[list[str], list[float]]:
    """Languages of a text and their shares, largest first; empty for a text without letters.

    Languages join in the order of their share among all; each further one must raise the
    log-likelihood by more than the Bayesian information criterion's price of a parameter.
    """
    bins, starts = trigrams(text)
    if not len(bins) or not model.languages:
        return [], []
    words = np.add.reduceat(model.log_probs[bins], starts, axis=0).astype(np.float64)
    likelihoods = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -50))
    order = np.argsort(-shares(likelihoods)[0], kind="stable")
    best, value = (order[:1], np.ones(1)), float(np.log(likelihoods[:, order[0]]).sum())
    price = np.log(len(words) + 1) / 2
    for size in range(2, len(order) + 1):
        share, fit_ = shares(likelihoods[:, order[:size]])
        if fit_ - price <= value:
            break
        best, value = (order[:size], share), fit_ - price
    rank = np.argsort(-best[1], kind="stable")
    return [model.languages[i] for i in best[0][rank]], best[1][rank].tolist()


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``languages`` and ``language_shares``, largest share first.

    Both are empty for a text that is null or has no letter. The model is broadcast; its
    size is ``BINS`` numbers per language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    make = lambda: (lambda body: infer(shared.value, body))
    found = text_function(make, "languages array<string>, language_shares array<double>")(text)
    return (docs.withColumn("_found", found)
            .withColumns({name: F.col(f"_found.{name}") for name in ("languages", "language_shares")})
            .drop("_found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, fitted on the documents that are not held out.

    Held out are ids whose checksum leaves 2 when divided by 4.
    """
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(id_checksum() % 4 == 2, F.lit(False))
    model = fit(docs.where(id_checksum() % 4 != 2))
    found = with_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out",
                        F.coalesce(F.get("languages", F.lit(0)), F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce(F.get("language_shares", F.lit(0)), F.lit(0.0)).alias("score"),
                        "languages")
