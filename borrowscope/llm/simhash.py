"""SimHash near duplicates: all pairs of 64-bit fingerprints up to three bits apart, by covering-code anchors.

Two fingerprints that differ in three bits at most agree to one bit in at least one half of
32 bits. Anchors of a half are the words of a perfect code over 31 of its bits, with the last bit left free. Every half lies
within one bit of its home anchor (the covering radius), so its partner lies within two bits of that anchor. Each fingerprint
therefore goes to all anchors within two bits of either half, and only fingerprints at
one anchor are compared.

Equal fingerprints count as one. At an anchor with many fingerprints not all pairs are listed: all are
first compared with one of them, then only those left outside the largest group with the rest. The groups are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borrowscope.llm.components import connected_components
from borrowscope.session import materialise

WORDS = 3
BITS_APART = 3
SEED = 42
_PART = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The SimHash of a text: each bit is 1 if more than half of the hashes of its word runs have it."""
    from xxhash import xxh64_intdigest
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    # Word runs are slices of the words joined by single spaces.
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(found) - words + 1)].tolist()
    ends = ends[min(words, len(found)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _PART):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i:i + _PART], ends[i:i + _PART])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], names=["doc_id", "fingerprint"])
    return run


def _flips() -> list[list[int]]:
    """For each remainder of a half, what leads to the anchors within two bits of it; the home anchor comes first.

    Bits 0 to 30 have the numbers 1 to 31, and the remainder is the exclusive or of the numbers of all set bits. Anchors are
    those with remainder 0; the last bit plays no part. So a remainder names the bit to flip on the way home, and two bits
    whose numbers combine to it lead to another anchor.
    """
    bit, free = (lambda number: 1 << number - 1), 1 << 31
    return [[0, free]] + [[bit(r), bit(r) | free, *(bit(i) | bit(i ^ r) for i in range(1, 32) if i != r and i < i ^ r)] for r in range(1, 32)]


def _at_anchors(nodes: DataFrame, upper: bool) -> DataFrame:
    """(anchor, fingerprint, home) for one half of every fingerprint."""
    half = F.shiftrightunsigned("fingerprint", 32) if upper else F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    numbered = [sum(1 << number - 1 for number in range(1, 32) if number >> k & 1) for k in range(5)]
    remainder = sum((F.bit_count(half.bitwiseAND(F.lit(bits))) % 2 * (1 << k) for k, bits in enumerate(numbered)), F.lit(1))
    flips = F.array(*(F.array(*(F.lit(flip).cast("long") for flip in own)) for own in _flips()))
    return (nodes.select("fingerprint", half.alias("half"), F.posexplode(F.element_at(flips, remainder.cast("int"))).alias("number", "flip"))
            .select((F.col("half").bitwiseXOR(F.col("flip")) + F.lit(int(upper) << 32)).alias("anchor"), "fingerprint", (F.col("number") == 0).alias("home")))


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= BITS_APART


def _linked(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """(node, component) of all fingerprints that have a near one."""
    together = Window.partitionBy("anchor")
    entries = (_at_anchors(nodes, False).union(_at_anchors(nodes, True))
               .withColumn("hub", F.min(F.when(F.col("home"), F.col("fingerprint"))).over(together))
               .withColumn("members", F.count("*").over(together)).where("members > 1 and hub is not null").drop("members"))
    entries = materialise(spark, entries, "simhash-anchors")
    links = entries.where((F.col("fingerprint") != F.col("hub")) & _near("fingerprint", "hub")).select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
    groups = materialise(spark, connected_components(spark, links, steps=2), "simhash-groups")

    placed = (entries.join(groups, entries.fingerprint == groups.node, "left")
              .select("anchor", "fingerprint", "home", F.coalesce("component", "fingerprint").alias("component")))
    sizes = placed.groupBy("anchor", "component").count()
    largest = sizes.groupBy("anchor").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
    placed = materialise(spark, placed.join(largest.where("groups > 1").drop("groups"), "anchor"), "simhash-mixed-anchors")
    a, b = placed.where("component <> largest").alias("a"), placed.alias("b")
    across = a.join(b, (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.component") != F.col("b.component"))
                    & (F.col("a.home") | F.col("b.home")) & _near("a.fingerprint", "b.fingerprint"))
    links = across.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    return connected_components(spark, groups.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a <> b").union(links))


def simhash_groups(spark: SparkSession, documents: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id.

    The fingerprint is the SimHash over all runs of ``words`` words (A-Z in lower case), as 16 hexadecimal digits. Shorter texts are one
    run; NULL and wordless texts have the fingerprint zero. Documents whose fingerprints differ in at most three bits are
    linked, and ``component_id`` is the smallest doc_id that links reach. Repeated rows stay
    repeated; a NULL doc_id names a component only if all its documents have none. Other columns are ignored. An empty table
    gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = materialise(spark, texts.mapInArrow(_fingerprints(words), "doc_id long, fingerprint long"), "simhash-fingerprints")
    nodes = materialise(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    groups = _linked(spark, nodes)
    named = nodes.join(groups, nodes.fingerprint == groups.node, "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
