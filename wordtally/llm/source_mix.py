"""Mix sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end on an axis of words. The axis,
run through again where a target exceeds the source, is cut into blocks of equal size. One
slot of the schedule is wanted per block. Points of a van der Corput sequence, mapped
through the cumulative shares of the sources, put the slots in an order in which every
source is served at an even pace; a source's slots, ranked in that order, take its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.texts import WORD_PATTERN, read_documents
from wordtally.session import new_run_folder

# Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
MIX_PERCENT = 150
MAX_EPOCHS = 2
BLOCK_WORDS = 4096
# Blocks of a source that one task schedules.
BLOCKS_PER_TASK = 1 << 16
# White space between words.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
# Parts of each source that are sorted apart, so that one source may hold most rows.
PARTS = 512


def _before(value: str, order: Window) -> Column:
    """The sum of ``value`` over all earlier rows of a window."""
    return F.coalesce(F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _with_start(rows: DataFrame, size: str, order: list[str], per_source: DataFrame) -> DataFrame:
    """``rows`` plus ``start``: the sizes of the rows before it in its source, in order of ``part`` and ``order``.

    Parts are summed first, combined before their shuffle; each then sorts on its own. The
    columns of ``per_source`` come along with the sums, so no row is shuffled by source.
    """
    totals = rows.groupBy("source_key", "part").agg(F.sum(size).alias("part_size"))
    offset = _before("part_size", Window.partitionBy("source_key").orderBy("part"))
    offsets = totals.withColumn("offset", offset).drop("part_size").join(per_source, "source_key")
    within = _before(size, Window.partitionBy("source_key", "part").orderBy(*order))
    return (rows.withColumn("within", within).join(offsets, ["source_key", "part"])
            .withColumn("start", F.col("offset") + F.col("within")).drop("offset", "within", "part"))


def lay_out(docs: DataFrame, columns: list[str], id: str = "doc_id", text: str = "text",
            source: str = "source") -> DataFrame:
    """Each document's ``row`` of ``columns``, its ``size`` in words and its ``start`` on its source's axis.

    ``source_key``, ``source_size`` and ``target`` describe its source. The shuffled order
    follows a hash of id and text, so reruns agree. A null text has no words.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    # A mark before each name keeps a null source apart from an empty name.
    key = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    shuffled = F.xxhash64(F.lit("mix"), id, text)
    rows = docs.select(F.struct(*columns).alias("row"), key.alias("source_key"), size.alias("size"),
                       shuffled.alias("shuffled"), F.pmod(F.shiftright(shuffled, 40), F.lit(PARTS)).alias("part"))
    return _with_start(rows, "size", ["shuffled", "size"], source_targets(rows)).drop("shuffled")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, mix_percent: int = MIX_PERCENT,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source_key, source_size, target`` from rows of ``source_key, size``.

    The mix is ``mix_percent`` of all sizes, shared by weight. A source stops at
    ``max_epochs`` times its size; what it can't take is shared among the others by weight.
    Sources are taken in the order in which they would reach their limit as the amount per
    unit of weight rises, so one pass finds the level that the rest share. The windows
    without partitions hold one row per source.
    """
    by_name, by_limit = Window.orderBy(F.col("source_key") == "", "source_key"), Window.orderBy("level", "source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("level", F.col("limit") / F.col("weight")))
    everyone = Window.partitionBy()
    whole = F.sum("source_size").over(everyone) * mix_percent / 100
    left = whole - _before("limit", by_limit)
    heavier = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    shared = limits.withColumn("share", left / heavier)
    # The first source that can't reach its limit sets the level for itself and all after it;
    # the shares of later ones are smaller.
    level = F.max(F.when(F.col("share") < F.col("level"), F.col("share"))).over(everyone)
    target = F.least("limit", F.col("weight") * F.coalesce(level, F.col("level")))
    return shared.select("source_key", "source_size", target.alias("target"))


def _places(targets: DataFrame, block_words: int) -> DataFrame:
    """``source_key, blocks, first, bits``: the positions of each source's blocks, and the bits of a position."""
    blocks = targets.select("source_key", F.ceil(F.floor("target") / block_words).alias("blocks")).where("blocks > 0")
    return blocks.select("*", _before("blocks", Window.orderBy("source_key")).alias("first"),
                         F.length(F.bin(F.sum("blocks").over(Window.partitionBy()) - 1)).alias("bits"))


def _slot() -> Column:
    """The slot of ``block``: of its source's positions with their bits in reverse, the one of that rank.

    Bits are settled from the lowest of the position, the highest of the slot. Each step
    counts the source's positions that have a zero there, and goes on among them or the others.
    """
    zeros = " - ".join(f"({end} - s.position + shiftleft(2L, i) - 1) div shiftleft(2L, i)" for end in ("first + blocks", "first"))
    return F.expr(f"""aggregate(sequence(0, bits - 1), struct(block AS rank, 0L AS position, 0L AS slot), (s, i) ->
        if(s.rank < {zeros}, struct(s.rank AS rank, s.position AS position, s.slot * 2 AS slot),
           struct(s.rank - ({zeros}) AS rank, s.position + shiftleft(1L, i) AS position, s.slot * 2 + 1 AS slot))).slot""")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source_key, block``: which block of which source each slot of the mix takes.

    Positions are shared among the sources in proportion to their blocks. Position ``p``
    is served at the time given by its bits in reverse, a van der Corput sequence, which
    spreads each source's positions evenly over the mix.
    """
    parts = F.explode(F.expr(f"sequence(0L, (blocks - 1) div {BLOCKS_PER_TASK})"))
    every = F.explode(F.expr(f"sequence(part * {BLOCKS_PER_TASK}, least(blocks, (part + 1) * {BLOCKS_PER_TASK}) - 1)"))
    places = _places(targets, block_words).withColumn("part", parts).repartition("source_key", "part")
    return places.withColumn("block", every).select(_slot().alias("slot"), "source_key", "block")


def copies(laid: DataFrame) -> DataFrame:
    """``laid``, once for each time the mix reaches the document.

    ``copy_start`` is where the copy begins on the repeated axis and ``taken`` how many of
    its words lie before the target. Documents that the mix doesn't reach are left out.
    """
    epochs = F.expr("sequence(0L, greatest(ceil(target / source_size) - 1, 0L))")
    return (laid.where("target >= 1").withColumn("epoch", F.explode(epochs))
            .withColumn("copy_start", F.col("epoch") * F.col("source_size") + F.col("start"))
            .withColumn("taken", F.least("size", F.floor("target") - F.col("copy_start")))
            .where("taken > 0"))


def scheduled_pieces(laid: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``laid`` as pieces: the words ``from_word`` to ``to_word`` of a document in a ``slot``.

    Reading the slots in order gives the mix. A document that spans blocks has a piece in each.
    """
    spans = F.sequence(F.expr(f"copy_start div {block_words}"),
                       F.expr(f"(copy_start + taken - 1) div {block_words}"))
    pieces = copies(laid).withColumn("block", F.explode(spans))
    begin = F.greatest(F.lit(0), F.col("block") * block_words - F.col("copy_start"))
    end = F.least("taken", (F.col("block") + 1) * block_words - F.col("copy_start"))
    # One row per source, so that no text is shuffled to find its slot.
    places = F.broadcast(_places(laid.select("source_key", "target").distinct(), block_words))
    return (pieces.withColumns({"from_word": begin, "to_word": end}).join(places, "source_key")
            .select("row", "source_key", "size", "start", "block", _slot().alias("slot"), "epoch", "from_word", "to_word"))


def mix_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in the order of its schedule, columns as they were: documents, repeated as often as it takes them.

    A document that spans blocks gives a row for its piece in each. Pieces keep the white
    space of the text. Documents without words take no part.
    """
    pieces = scheduled_pieces(lay_out(docs, docs.columns, id, text, source), block_words)
    whole = F.col("row")[text]
    words = F.regexp_extract_all(whole, F.lit(rf"(?:^{SPACE_PATTERN}+)?{WORD_PATTERN}{SPACE_PATTERN}*"), F.lit(0))
    piece = F.array_join(F.slice(words, (F.col("from_word") + 1).cast("int"), (F.col("to_word") - F.col("from_word")).cast("int")), "")
    kept = F.when(F.col("to_word") - F.col("from_word") == F.col("size"), whole).otherwise(piece)
    row = F.struct(*[(kept if name == text else F.col("row")[name]).alias(name) for name in docs.columns])
    order = ["slot", "epoch", "start"]
    return pieces.select(row.alias("row"), *order).orderBy(*order).select("row.*")


def taken_words(laid: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``source_key, start, taken, first_slot`` of the documents whose blocks have a slot in the schedule.

    ``taken`` counts the words that the mix takes, repeats included; ``first_slot`` is where
    it first meets the document.
    """
    slots = schedule(laid.select("source_key", "target").distinct(), block_words)
    return (scheduled_pieces(laid, block_words).drop("slot").join(slots, ["source_key", "block"])
            .groupBy("source_key", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"),
                                                F.min("slot").alias("first_slot")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the scheduled mix takes from every document, with its source's size and target.

    ``first_slot`` tells where the mix first takes from it, null if it never does.
    """
    folder = new_run_folder(spark, "mix")
    lay_out(read_documents(spark, data_dir), ["doc_id"]).write.parquet(folder)
    laid = spark.read.parquet(folder)
    # A document without words starts where the next one does, and takes nothing.
    words = lambda name: F.when(F.col("size") > 0, F.col(name))
    return laid.join(taken_words(laid), ["source_key", "start"], "left").select(
        "row.doc_id", "size", "source_size", "target", F.coalesce(words("taken"), F.lit(0)).cast("long").alias("taken"),
        words("first_slot").alias("first_slot"))
