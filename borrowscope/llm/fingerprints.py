"""Document fingerprints from closed syncmers, with column expressions only.

Of every run of four words, the three pairs of neighbours inside are hashed; the
run is an anchor if its smallest pair is the first or the last. Whether a run is
chosen depends on nothing outside it, so equal passages have equal anchors
wherever they stand. A fingerprint keeps the smallest anchor codes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchor codes in a fingerprint, of eight hexadecimal digits each.
CODES = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Runs of characters other than space and 0x09-0x0D."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")


def _runs(pairs: Column, chosen: Callable[[Column, Column], Column]) -> Column:
    """``chosen(code, position)`` of each run of four words that is an anchor, NULL for the others."""
    def run(first: Column, i: Column) -> Column:
        last = F.get(pairs, i + 2)
        code = F.xxhash64(first, last).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(F.get(pairs, i + 1) >= F.least(first, last), F.when(last.isNotNull(), chosen(code, i)))
    return F.transform(pairs, run)


def _anchors(text: Column, chosen: Callable[[Column, Column], Column]) -> Column:
    def of(words: Column) -> Column:
        more = F.greatest(F.size(words) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(words, 1, more), F.slice(words, 2, more), lambda a, b: F.xxhash64(a, b))
        whole = F.array(chosen(F.xxhash64(F.array_join(words, " ")).bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0)))
        return (F.when(F.size(words) >= 4, _let(pairs, lambda p: _runs(p, chosen)))
                .when(F.size(words) > 0, whole).otherwise(F.slice(whole, 1, 0)))
    return _let(_words(F.coalesce(text, F.lit(""))), of)


def syncmers(text: Column) -> Column:
    """Anchors of a text in order, as (position in words, code), to match passages of two texts.

    A text of one to three words is one anchor; one without words, or NULL, has none.
    """
    return F.array_compact(_anchors(text, lambda code, i: F.struct(i.alias("position"), code.alias("code"))))


def _shortened(codes: Column) -> Column:
    return F.array_join(F.transform(F.slice(F.sort_array(F.array_distinct(codes)), 1, CODES), lambda c: F.lpad(F.hex(c), 8, "0")), "")


def fingerprint(text: Column) -> Column:
    """The smallest distinct anchor codes, ascending, as one string; empty without words."""
    return _shortened(F.array_compact(_anchors(text, lambda code, i: code)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors of two fingerprints: 1 for equal ones, 0 to 1 else."""
    codes = lambda x: F.regexp_extract_all(x, F.lit("[0-9A-F]{8}"), F.lit(0))

    def compare(both: Column) -> Column:
        lowest = F.slice(F.sort_array(F.array_union(both[0], both[1])), 1, CODES)
        return F.size(F.array_intersect(F.array_intersect(lowest, both[0]), both[1])) / F.size(lowest)
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(_let(F.array(codes(a), codes(b)), compare))


def common_share(a: Column, b: Column) -> Column:
    """Share of distinct anchor codes that two lists have in common: 1 if both have none, 0 if only one has."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(union, F.lit(1)))


def _with_next(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next larger doc_id; the first document follows the last one.

    Documents are dealt into ranges of doc_id, so that each text moves once and meets its next one there. Only the first text of each range
    is also needed by the range before it.
    """
    cells = 3 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.array(*map(F.lit, sorted(set(documents.approxQuantile("doc_id", [i / cells for i in range(1, cells)], 0.1 / cells)))))
    placed = documents.withColumn("cell", F.size(F.filter(cuts, lambda cut: cut <= F.col("doc_id"))))
    down = Window.partitionBy("cell").orderBy(F.desc("doc_id"), F.desc("text"))
    is_first = ~F.lead("doc_id").over(down).eqNullSafe(F.col("doc_id"))
    above = F.last(F.when(F.col("is_first"), F.col("text")), ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, -1))
    inside = placed.withColumn("is_first", is_first).withColumn("above", above)

    firsts = placed.groupBy("cell").agg(F.min(F.struct("doc_id", "text"))["text"].alias("text"))
    # One row per range: a small table.
    in_order = Window.orderBy("cell")
    beyond = F.coalesce(F.lead("text").over(in_order), F.first("text").over(in_order))
    firsts = firsts.select(F.col("cell").alias("own_cell"), beyond.alias("beyond"))
    return inside.join(firsts, inside.cell == firsts.own_cell).select("doc_id", "text", F.coalesce("above", "beyond").alias("next_text"))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    The edited form has the last quarter of the characters replaced by as many
    of the next document's first ones, in order of doc_id. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (to the
    edited form), near_next (to the next document) and ``anchors``, all anchors of the text with their positions. Both shares
    are those of all anchors. NULL texts are empty. Of
    rows that share a doc_id, the smallest text stands for it as a next one. A
    row without doc_id has no next document: its last quarter is cut off and
    near_next is 0. Other columns are ignored. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    alone = texts.where("doc_id is null").withColumn("next_text", F.lit(None).cast("string"))
    rows = _with_next(texts.where("doc_id is not null")).union(alone)
    head = F.coalesce(F.expr("substring(next_text, 1, cast(floor(length(text) / 4) as int))"), F.lit(""))
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))"), head)
    rows = rows.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), syncmers(F.col("text")).alias("anchors"),
        syncmers(F.col("edited"))["code"].alias("edited_codes"), F.when(F.col("next_text").isNotNull(), syncmers(F.col("next_text"))["code"]).alias("next_codes"))
    own = F.col("anchors.code")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", _shortened(own).alias("fingerprint"), _shortened(F.col("edited_codes")).alias("edited_fingerprint"),
        common_share(own, F.col("edited_codes")).alias("near_edited"),
        F.coalesce(common_share(own, F.col("next_codes")), F.lit(0.0)).alias("near_next"), "anchors")
