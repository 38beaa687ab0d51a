"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, hint (a weaker sign), threat, target, negation, report, or
other. Four small transducers are composed into one automaton: negation marks the insults
it governs, reported speech marks what is quoted, the target transducer notes who is
addressed, and the last one keeps the worst offence. The state at the end of a clause names
its pattern. Patterns carry weights by how often they occur, and the heaviest one decides a
document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.samples import id_checksum, sample_per_class
from wordtally.llm.texts import read_documents, ship_package, text_function
from wordtally.session import new_run_folder, table_path

OTHER, INSULT, HINT, THREAT, TARGET, NEGATION, REPORT = range(7)

# Terminals known beforehand, in English, German, French and Spanish.
TERMINALS = {
    INSULT: "idiot moron imbecile stupid loser scum worthless pathetic disgusting dumb "
            "dummkopf arschloch abschaum connard imbécile ordure estúpido imbécil escoria",
    HINT: "trash clown fool liar ugly filth müll lügner menteur clochard basura payaso",
    THREAT: "kill hurt destroy shoot stab strangle töten umbringen erschießen tuer frapper matar golpear",
    TARGET: "you your yours he him she her they them du dich dir ihr euch tu toi vous tú usted ustedes vosotros",
    NEGATION: "not never no isn't aren't nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called wrote quoted quote claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
NEGATION_SCOPE = 3
MANY = 4
BIAS = -3.0
# About so many documents per label are used to fit stems and weights.
SAMPLE_DOCUMENTS = 6000
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# A learned stem occurs in so many times the share of toxic documents that it has of clean ones.
MIN_RATIO = 8
CACHE_WORDS = 300_000

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")


# Each transducer maps (state, symbol) to (state, symbol). Symbols between them are tuples
# (kind, negated, reported).
def _negate(left: int, symbol: tuple) -> tuple[int, tuple]:
    kind, _, reported = symbol
    return (NEGATION_SCOPE if kind == NEGATION else max(0, left - 1)), (kind, left > 0, reported)


def _report(open_: int, symbol: tuple) -> tuple[int, tuple]:
    kind, negated, _ = symbol
    return int(open_ or kind == REPORT), (kind, negated, bool(open_))


def _address(state: int, symbol: tuple) -> tuple[int, tuple]:
    """1 once a target is named, 2 after a threat, 3 once a target follows the threat."""
    if symbol[0] == TARGET:
        state |= 1
    elif symbol[0] == THREAT and state < 2:
        state = 2
    return state, symbol


def _offend(worst: tuple, symbol: tuple) -> tuple[tuple, tuple]:
    """Keeps the worst offence: plain before reported before negated, insult before threat before hint."""
    kind, negated, reported = symbol
    if kind not in (INSULT, HINT, THREAT):
        return worst, symbol
    severity = (not negated, not reported, {INSULT: 3, THREAT: 2, HINT: 1}[kind])
    return max(worst, severity), symbol


CASCADE = ((_negate, 0), (_report, 0), (_address, 0), (_offend, (False, False, 0)))


def _compose() -> tuple[dict, dict, tuple]:
    """Transitions and clause patterns of the composed automaton, over the states it can reach."""
    start = tuple(state for _, state in CASCADE)
    moves, waiting = {}, [start]
    while waiting:
        states = waiting.pop()
        for kind in range(7):
            symbol, after = (kind, False, False), []
            for (step, _), state in zip(CASCADE, states):
                state, symbol = step(state, symbol)
                after.append(state)
            moves[states, kind] = tuple(after)
            if (tuple(after), OTHER) not in moves and tuple(after) not in waiting and tuple(after) != states:
                waiting.append(tuple(after))
    patterns = {}
    for states, _ in moves:
        plain, direct, severity = states[3]
        if severity:
            offence = {3: "insult", 2: "threat", 1: "hint"}[severity]
            patterns[states] = " ".join([offence, *["aimed"] * (states[2] % 2), *["negated"] * (not plain),
                                         *["reported"] * (not direct)])
    return moves, patterns, start


MOVES, PATTERNS, START = _compose()


def default_weight(pattern: str) -> float:
    """The weight of a pattern such as ``insult aimed x2`` before any labelled document is seen."""
    words = pattern.split()
    weight = {"insult": 4.0, "threat": 0.5, "hint": 1.0}[words[0]]
    if "aimed" in words:
        weight += 3.5 if words[0] == "threat" else 1.0
    return weight / (1 + ("negated" in words) + ("reported" in words)) + log(int(words[-1][1:]))


@dataclass
class Grammar:
    """Words and word stems that stand for symbols, and the weights of clause patterns."""

    stems: dict[str, int] = field(default_factory=dict)
    weights: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.words = {word: kind for kind, words in TERMINALS.items() for word in words.split()}
        self.words |= dict.fromkeys(".!?;:\n", -1)
        self.known = dict(self.words)

    def symbol(self, word: str) -> int:
        """The symbol of a lower-case word, by its strongest learned stem; -1 ends a clause."""
        found = self.known.get(word)
        if found is None:
            found = min((self.stems[stem] for stem in stems_of(word) if stem in self.stems), default=OTHER)
            if len(self.known) >= CACHE_WORDS:
                self.known = dict(self.words)
            self.known[word] = found
        return found

    def patterns(self, text: str) -> set[str]:
        """Clause patterns of a text, each with the number of clauses, ``MANY`` at most."""
        symbols = [*map(self.symbol, _TOKEN.findall(text.lower())), -1]
        if not {INSULT, HINT, THREAT} & set(symbols):
            return set()
        found: Counter = Counter()
        state = START
        for symbol in symbols:
            if symbol >= 0:
                state = MOVES[state, symbol]
            else:
                if state in PATTERNS:
                    found[PATTERNS[state]] += 1
                state = START
        return {f"{pattern} x{min(times, MANY)}" for pattern, times in found.items()}

    def score(self, text: str) -> float:
        """Between 0 and 1, from the heaviest pattern; without any pattern, that of the bias."""
        weights = [self.weights.get(pattern) or default_weight(pattern) for pattern in self.patterns(text)]
        return 1 / (1 + exp(-BIAS - max(weights, default=0.0)))


def stems_of(word: str) -> list[str]:
    """Prefixes of a word, shortest first, and the word itself closed by a full stop."""
    return [*(word[:n] for n in STEM_LENGTHS if n <= len(word)), word + "."]


def _document_frequencies(sample: DataFrame, extract) -> list:
    """``item, toxic, clean``: in how many documents of each label an item occurs."""

    def count(batches):
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic.as_py()].update(extract(text.as_py()))
        items = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict({"item": items, "toxic": [seen[1][i] for i in items],
                                          "clean": [seen[0][i] for i in items]},
                                         pa.schema([("item", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))

    return (sample.select("text", "toxic").mapInArrow(count, "item string, toxic long, clean long")
            .groupBy("item").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_documents: int = SAMPLE_DOCUMENTS) -> Grammar:
    """Learn stems and pattern weights from labelled documents.

    About ``sample_documents`` per label are used. Of documents that share their
    smallest-hashed sentence, which copies do, the one with the smallest id is used. Stems come from one half of them and
    weights from the other, so a stem that merely fits its half earns no weight. Stems
    must occur in at least five toxic documents and hardly in clean ones. Without labels, the
    terminals known beforehand and default weights remain.
    """
    ship_package()
    chosen = sample_per_class(labels.where(F.col(label).isin(0, 1)), id, label, sample_documents)
    chosen = chosen.groupBy(id).agg(F.max(label).cast("int").alias("toxic"))
    parts = F.filter(F.split(text, r"[.\n]+"), lambda part: part.rlike(r"\w"))
    sentence = F.coalesce(F.array_min(F.transform(parts, lambda part: F.xxhash64(part))), F.xxhash64(text))
    # The sample is bounded, so its ids are broadcast and no text is shuffled to find it.
    sample = (docs.where(F.col(text).isNotNull()).select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id)
              .groupBy(sentence.alias("sentence")).agg(F.min(F.struct(id, "toxic", "text")).alias("kept"))
              .select("kept.text", "kept.toxic", "sentence"))
    folder = new_run_folder(docs.sparkSession, "labelled")
    sample.write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Grammar()
    half = F.pmod("sentence", F.lit(2))

    def stems(body: str) -> set[str]:
        return {stem for word in set(_TOKEN.findall(body.lower())) for stem in stems_of(word)}

    ratio = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 0.5) / sizes[0])
    learned = (_document_frequencies(sample.where(half == 0), stems)
               .where((F.col("toxic") >= 5) & (ratio >= MIN_RATIO)).collect())
    grammar = Grammar({row["item"]: INSULT if row["toxic"] >= 15 and row["clean"] <= row["toxic"] / 50 else HINT
                       for row in learned})
    found = _document_frequencies(sample.where(half == 1), grammar.patterns).collect()
    for row in found:
        prior = 1 / (1 + exp(-default_weight(row["item"])))
        toxic, clean = 200 * row["toxic"] / sizes[1], 200 * row["clean"] / sizes[0]
        grammar.weights[row["item"]] = log((toxic + prior) / (clean + 1 - prior))
    return grammar


def with_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs`` plus ``toxicity``, from 0 to 1; null and empty texts get the score of no pattern."""
    shared = docs.sparkSession.sparkContext.broadcast((grammar.stems, grammar.weights))

    def make():
        local = Grammar(*shared.value)
        return lambda body: (local.score(body),)

    return docs.withColumn("toxicity", text_function(make, "value double")(text)["value"])


def fit_stored(spark: SparkSession, docs: DataFrame, data_dir: str) -> Grammar:
    """Fit on ``docs`` and the stored labels, less the ids held out (checksum divisible by 5)."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return fit(docs, labels.where(id_checksum() % 5 != 0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = read_documents(spark, data_dir)
    scored = with_toxicity(docs.select("doc_id", "text"), fit_stored(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(id_checksum() % 5 == 0, F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
