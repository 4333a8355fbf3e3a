"""Mix sources to target weights by a low-discrepancy schedule of equal blocks of words.

Each source's documents are put in a hashed order, and the words of that order
are cut into blocks. Van der Corput points are mapped through the sources'
cumulative shares of the schedule: point ``n`` falls into the interval of one
source and makes that source's next block come ``n``-th. So every stretch of
the schedule has nearly the target shares. Bit reversal is its own inverse,
so each source's points are listed directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borrowscope.session import materialise

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 1024
#: Rows of the schedule that one row of the generator makes.
_RUN = 4096


def count_words(text: Column) -> Column:
    """Runs of characters other than space and 0x09-0x0D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def source_targets(sized: DataFrame, weights: tuple[float, ...], volume: float, repeats: int) -> DataFrame:
    """One row per source: number, size, and the words that the mix takes from it.

    Sources in order of their names, NULL last, take the weights in turn and
    share ``volume`` times all words. No source gives more than ``repeats``
    times its words; what that leaves is shared by weight among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy()
    sources = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
               .withColumn("most", F.col("source_size") * repeats)
               .withColumn("all", F.sum("source_size").over(everywhere) * F.lit(float(volume))))
    # From the source that fills up first: full if an even share of the rest would exceed it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("full", F.col("most") * ahead <= (F.col("all") - before) * F.col("weight"))
    given = F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everywhere), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everywhere)
    level = (F.col("all") - given) / open_weight
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * level)
    return sources.select("source", "number", "source_size", target.alias("target"),
                          F.least(F.round(target).cast("long"), F.col("most")).alias("words"))


def _running(rows: DataFrame, group: str, cell: Column, order: list[str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's earlier rows.

    Groups are cut into cells in their order, so no task sorts a whole group.
    """
    rows = rows.withColumn("cell", cell).withColumn("value", value)
    whole = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(group, "cell").agg(F.sum("value").alias("cell_value"))
    cells = cells.withColumn("earlier", F.coalesce(F.sum("cell_value").over(whole), F.lit(0))).drop("cell_value")
    within = Window.partitionBy(group, "cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("value").over(within), F.lit(0)))
    return (rows.join(cells, [group, "cell"]).withColumn("before", F.col("earlier") + F.col("inside"))
            .drop("cell", "value", "earlier", "inside"))


def mix_sources(spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, volume: float = 1.5,
                repeats: int = 2, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """(schedule, taken) of the mix.

    ``schedule`` has a row for each part of a document in each block: position
    (ascending, with gaps), source, doc_id, row_key, first_word and words.
    ``taken`` has a row for each document: doc_id, row_key, source, size,
    source_size, target, taken (its words in the schedule, repeats counted) and
    positions (those of its blocks in the schedule, ascending).
    Texts without words or NULL take no part and have taken 0. Repeated rows
    count each. Other columns are ignored. Reruns give the same schedule.
    """
    sized = documents.select("doc_id", "source", _row_key().alias("row_key"), count_words(F.col("text")).alias("size"))
    sized = materialise(spark, sized, "mix-sizes")
    sources = materialise(spark, source_targets(sized, weights, volume, repeats), "mix-sources")

    n_documents = sized.count()
    cells = int(n_documents**0.5) + 1
    placed = sized.join(sources, sized.source.eqNullSafe(sources.source)).drop(sources.source)
    cell = F.floor(F.col("row_key") / F.lit(2.0**64 / cells))
    placed = _running(placed, "number", cell, ["row_key", "doc_id"], F.col("size"))
    placed = materialise(spark, placed, "mix-places")

    blocks = F.ceil(F.col("source_size") / block_words)
    rounds = F.floor(F.col("words") / F.col("source_size"))
    slots = rounds * blocks + F.ceil((F.col("words") - rounds * F.col("source_size")) / block_words)
    counted = (sources.where("words > 0").withColumn("blocks", blocks).withColumn("slots", slots)
               .withColumn("first", F.coalesce(F.sum("slots").over(
                   Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    total = counted.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    slot = (counted.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {_RUN}"))))
            .repartition("number", "run")
            .withColumn("point", F.explode(F.sequence(F.col("run") * _RUN, F.least((F.col("run") + 1) * _RUN, F.col("slots")) - 1)))
            .withColumn("position", F.conv(F.reverse(F.lpad(F.bin(F.col("first") + F.col("point")), bits, "0")), 2, 10).cast("long")))
    # Written first: the planner can't foresee how many rows these few sources make, and would broadcast them.
    slot = materialise(spark, slot, "mix-slots")
    wide = max(1, 2**bits // (int(total**0.5) + 1))
    slot = _running(slot, "number", F.expr(f"position div {wide}"), ["position"], F.lit(1))
    # The source's before-th block, and the words before it in the repeated order of documents.
    slot = (slot.withColumn("block", F.expr("before % blocks"))
            .withColumn("left", F.col("words") - F.expr("before div blocks") * F.col("source_size") - F.col("block") * block_words)
            .select("number", "source", "block", "position", "left"))

    parts = (placed.where("size > 0").select("number", "doc_id", "row_key", "before", "size", F.explode(F.sequence(
        F.expr(f"before div {block_words}"), F.expr(f"(before + size - 1) div {block_words}"))).alias("block")))
    start = F.greatest("before", F.col("block") * block_words)
    end = F.least(F.col("before") + F.col("size"), F.col("block") * block_words + F.least(F.lit(block_words), F.col("left")))
    schedule = (parts.join(slot, ["number", "block"]).withColumn("start", start).withColumn("words", end - start).where("words > 0")
                .select("position", "number", "source", "doc_id", "row_key", "before", (F.col("start") - F.col("before")).alias("first_word"), "words"))
    taken = schedule.groupBy("number", "before").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_set("position")).alias("positions"))
    taken = (placed.join(taken.withColumn("full", F.lit(True)), (placed.number == taken.number) & (placed.before == taken.before)
                         & (placed.size > 0), "left")
             .select("doc_id", "row_key", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                     F.coalesce("positions", F.array().cast("array<long>")).alias("positions")))
    return schedule.drop("number", "before"), taken


def take_mix(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them: absent, whole, repeated, or cut after its last taken word.

    Rows come in the order of the schedule, so every stretch of the result has nearly the
    target shares; copies of a document stand where their blocks do. White space up to the
    cut stays as it is. All columns stay, whatever their names. Rows that repeat each other take equal parts.
    """
    _, taken = mix_sources(spark, documents, **options)
    taken = (taken.where("taken > 0").groupBy("doc_id", "row_key")
             .agg(F.max("size").alias("size"), F.ceil(F.avg("taken")).alias("taken"), F.min("positions").alias("positions")))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), _row_key().alias("key"))
    rows = rows.join(taken, F.col("row_id").eqNullSafe(taken.doc_id) & (F.col("key") == taken.row_key))
    copies = F.expr("(taken - 1) div size + 1")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    place = F.get("positions", F.floor(F.col("copy") * F.size("positions") / copies).cast("int"))
    left = F.col("taken") - F.col("copy") * F.col("size")
    # Pieces end where a word does.
    pieces = F.split(F.col("row.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(pieces, 1, left.cast("int")), ""))
    return (rows.select(F.col("row").withField("text", text).alias("row"), place.alias("place"), "key")
            .orderBy("place", "key").select("row.*"))
