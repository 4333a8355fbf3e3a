"""Near-duplicate documents: exact Jaccard links over word shingles, and their components.

The join is a prefix filter. Shingles are ordered from rare to frequent; two
sets that are similar enough must share one of the first few shingles in that
order. Only those are shuffled, length, position and hash ranges of the sets
prune the candidates, and each pair left is verified once on whole sets.

Groups of copies may hold thousands of documents, so pairs are not listed
within a group. Equal sets count as one node. In each group of nodes that share
a prefix shingle, all members are first compared with the member that has the
fewest rarer shingles (a common original, if there is one); then only members
that are still in different components are compared with each other. The
components are the same as those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borrowscope.llm import flat
from borrowscope.llm.components import connected_components
from borrowscope.session import materialise

WORDS = 5
PERCENT = 75
#: Most buckets of the shingle frequency table that every task gets (4 bytes each); there are two for each document up to there.
MOST_BUCKETS = 1 << 24
_LEAST_BUCKETS = 1 << 20
_PARTS = 64
_RANGES = 16
#: Hash ranges by which pairs are compared again before their whole sets are.
_FINE_RANGES = 1024
_BLOCK_BYTES = 1 << 19
#: Sets that a task remembers in order not to emit copies.
_REMEMBERED = 50_000
#: A prefix shingle at least this frequent is dealt over several tasks.
_HOT = 2000
_SALTS = 32
#: Size of the table that tells tasks which documents to compare.
_FILTER_BITS = 1 << 23


def _document_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle hashes) for every text of a batch."""
    for first, data, bounds in flat.text_blocks(column, _BLOCK_BYTES):
        data = flat.lower_ascii(data)
        start, end, upto = flat.find_words(data, bounds)
        hashes = flat.span_hashes(data, start, end)
        runs = flat.run_hashes(hashes, words)
        for i in range(len(bounds) - 1):
            a, b = upto[i], upto[i + 1]
            if b - a >= words:
                yield first + i, np.unique(runs[a:b - words + 1])
            elif b > a:
                yield first + i, flat.run_hashes(hashes[a:b], int(b - a))
            else:
                yield first + i, hashes[:0]


def _node(shingles: np.ndarray) -> int:
    """An identity of the whole set."""
    total = flat.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(flat.mix(np.array([total]))[0].astype(np.int64))


def _profile(words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(buckets, np.uint32)
        for batch in batches:
            sizes, nodes, ranges, pending = [], [], [], []
            for _, shingles in _document_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                ranges.append(np.bincount((shingles >> np.uint64(60)).astype(np.int64), minlength=_RANGES).astype(np.int32))
                pending.append(shingles)
                if len(pending) == 1000:
                    _count(frequency, pending)
            _count(frequency, pending)
            n = len(sizes)
            flat_ranges = np.concatenate(ranges) if ranges else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                pa.ListArray.from_arrays(np.arange(0, _RANGES * n + 1, _RANGES, dtype=np.int32), flat_ranges),
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=_PROFILE_NAMES)
        parts = frequency.reshape(_PARTS, -1)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(_PARTS, pa.int64()), pa.nulls(_PARTS, pa.int64()), pa.nulls(_PARTS, pa.int64()),
            pa.nulls(_PARTS, pa.list_(pa.int32())), pa.array(range(_PARTS), pa.int32()),
            pa.array([p.tobytes() for p in parts], pa.binary())], names=_PROFILE_NAMES)
    return run


_PROFILE_NAMES = ["doc_id", "n_shingles", "node", "ranges", "part", "counts"]
_PROFILE_SCHEMA = "doc_id long, n_shingles long, node long, ranges array<int>, part int, counts binary"


def _count(frequency: np.ndarray, pending: list[np.ndarray]) -> None:
    if pending:
        np.add.at(frequency, (np.concatenate(pending) & np.uint64(len(frequency) - 1)).astype(np.int64), np.uint32(1))
        pending.clear()


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            values = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
            totals[part] = totals[part] + values if part in totals else values
    yield pa.RecordBatch.from_arrays([
        pa.array(totals, pa.int32()), pa.array([np.minimum(v, 2**32 - 1).astype(np.uint32).tobytes() for v in totals.values()],
                                               pa.binary())], names=["part", "counts"])


def _frequency_table(profile: DataFrame) -> np.ndarray:
    """Frequencies of shingles by hash bucket over all documents."""
    parts = (profile.where("part is not null").select("part", "counts").repartition(_PARTS, "part")
             .mapInArrow(_sum_parts, "part int, counts binary").collect())
    if not parts:
        return np.zeros(_LEAST_BUCKETS, np.uint32)
    return np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in sorted(parts, key=lambda r: r["part"])])


def _prefixes(words: int, percent: int, table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen = table.value, set()
        for batch in batches:
            out, rows = [], 0
            for _, shingles in _document_sets(batch.column("text"), words):
                size = len(shingles)
                node = _node(shingles) if size else None
                if node is None or node in seen:  # a copy adds no other entries
                    continue
                if len(seen) == _REMEMBERED:
                    seen.clear()
                seen.add(node)
                often = frequency[(shingles & np.uint64(len(frequency) - 1)).astype(np.int64)]
                prefix = np.argsort(often, kind="stable")[:size - -(-percent * size // 100) + 1]
                salt = np.where(often[prefix] >= _HOT, 1 + node % _SALTS, 0)  # 0: not dealt over tasks
                out.append((shingles[prefix], np.full(len(prefix), node), np.full(len(prefix), size), np.arange(len(prefix)), salt))
                rows += len(prefix)
                if rows > 200_000:
                    yield _entry_batch(out)
                    out, rows = [], 0
            if out:
                yield _entry_batch(out)
    return run


def _entry_batch(out: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    gram, node, size, position, salt = (np.concatenate(x) for x in zip(*out))
    return pa.RecordBatch.from_arrays([
        pa.array(gram.view(np.int64)), pa.array(node.astype(np.int64)), pa.array(size.astype(np.int32)),
        pa.array(position.astype(np.int32)), pa.array(salt.astype(np.int32))], names=["gram", "node", "size", "position", "salt"])


def _id_bits(ids: np.ndarray) -> np.ndarray:
    return (flat.mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(_FILTER_BITS - 1)).astype(np.int64)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A table of fixed size that tells which documents cannot be among the given ids."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(_FILTER_BITS, bool)
        for batch in batches:
            marked[_id_bits(batch.column("doc_id").to_numpy())] = True
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(
            [np.packbits(p).tobytes() for p in np.split(marked, _PARTS)], pa.binary())], names=["part", "bits"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, bits in zip(batch.column("part").to_pylist(), batch.column("bits").to_pylist()):
                parts[part] = parts.get(part, 0) | np.frombuffer(bits, np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())], names=["part", "bits"])

    schema = "part int, bits binary"
    rows = ids.mapInArrow(mark, schema).repartition(_PARTS, "part").mapInArrow(join, schema).collect()
    bits = b"".join(r["bits"] for r in sorted(rows, key=lambda r: r["part"]))
    return np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool) if bits else np.zeros(_FILTER_BITS, bool)


def _sets(words: int, wanted):
    """Shingle sets of the documents that the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").filter(pa.array(wanted.value[_id_bits(batch.column("doc_id").to_numpy())]))
            for first in range(0, len(texts), 500):
                sets = [s for _, s in _document_sets(texts.slice(first, 500), words) if len(s)]
                bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([_node(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(bounds, values)], names=["node", "shingles"])
    return run


def _fine_ranges(words: int, wanted):
    """How many shingles each document that the filter lets through has in every fine hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").filter(pa.array(wanted.value[_id_bits(batch.column("doc_id").to_numpy())]))
            for first in range(0, len(texts), 500):
                nodes, counts = [], []
                for _, shingles in _document_sets(texts.slice(first, 500), words):
                    if len(shingles):
                        nodes.append(_node(shingles))
                        counts.append(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=_FINE_RANGES).astype(np.int32))
                bounds = np.arange(0, _FINE_RANGES * len(nodes) + 1, _FINE_RANGES, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.ListArray.from_arrays(
                    bounds, np.concatenate([np.zeros(0, np.int32), *counts]))], names=["node", "ranges"])
    return run


def _of_pairs(spark: SparkSession, pairs: DataFrame, texts: DataFrame, nodes: DataFrame, derive, schema: str) -> DataFrame:
    """What ``derive`` makes of one document of each node that occurs in the pairs."""
    involved = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    first_ids = nodes.join(involved, "node", "left_semi").select(F.coalesce("first_id", F.lit(0)).alias("doc_id"))
    wanted = spark.sparkContext.broadcast(_id_filter(first_ids))
    derived = texts.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text").mapInArrow(derive(wanted), schema)
    return materialise(spark, derived.join(involved, "node", "left_semi").dropDuplicates(["node"]), "shingle-sets")


def _verified(spark: SparkSession, pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar; each is compared once.

    Before whole sets are made, the shingles of both sets are compared by hash
    range, first by few and then by many: the smaller counts bound what the sets can share.
    """
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ends = [nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("ranges").alias(f"r_{x}")) for x in "ab"]
    shared = F.aggregate(F.zip_with("r_a", "r_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    enough = lambda both: (100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = pairs.join(ends[0], "a").join(ends[1], "b").where(enough(shared.cast("long"))).select("a", "b", "n_a", "n_b")
    pairs = materialise(spark, pairs, "shingle-pairs")

    fine = _of_pairs(spark, pairs, texts, nodes, lambda wanted: _fine_ranges(words, wanted), "node long, ranges array<int>")
    ends = [fine.select(F.col("node").alias(x), F.col("ranges").alias(f"r_{x}")) for x in "ab"]
    pairs = pairs.join(ends[0], "a").join(ends[1], "b").where(enough(shared.cast("long"))).select("a", "b", "n_a", "n_b")
    pairs = materialise(spark, pairs, "shingle-pairs")

    sets = _of_pairs(spark, pairs, texts, nodes, lambda wanted: _sets(words, wanted), "node long, shingles array<long>")
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    links = (pairs.join(left, "a").join(right, "b")
             .where(enough(F.size(F.array_intersect("s_a", "s_b")).cast("long"))).select("a", "b"))
    return materialise(spark, links, "shingle-links")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, words: int = WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``words`` words (A-Z in lower
    case); a shorter text is one run. Two documents are linked when their sets'
    intersection is at least ``percent`` per cent of the union. ``component_id``
    is the smallest doc_id that links reach. A NULL or wordless text has an
    empty set and only itself. Repeated rows stay repeated; a NULL doc_id is
    never a component's name unless all its documents have none. Other columns
    are ignored. An empty table gives an empty result.
    """
    texts = documents.select("doc_id", "text")
    buckets = min(MOST_BUCKETS, max(_LEAST_BUCKETS, 1 << (2 * documents.count()).bit_length()))
    profile = materialise(spark, texts.mapInArrow(_profile(words, buckets), _PROFILE_SCHEMA), "shingle-profile")
    members = profile.where("part is null").select("doc_id", "n_shingles", "node", "ranges")
    nodes = materialise(spark, members.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("ranges").alias("ranges")), "shingle-nodes")

    table = spark.sparkContext.broadcast(_frequency_table(profile))
    entries = texts.mapInArrow(_prefixes(words, percent, table), "gram long, node long, size int, position int, salt int")
    together = Window.partitionBy("gram", "salt")
    # An entry alone in its salt may have partners in others, so only undealt ones go.
    entries = (entries.withColumn("again", F.coalesce(F.lag("node").over(together.orderBy("node")) == F.col("node"), F.lit(False)))
               .withColumn("shared", F.min("node").over(together) < F.max("node").over(together))
               .where("not again and (shared or salt > 0)").select("gram", "node", "size", "position"))
    entries = materialise(spark, entries, "shingle-entries")

    def may_link(size_a, position_a, size_b, position_b):
        """Length and positional filter: the shingles from here on bound what can be shared."""
        return ((100 + percent) * F.least(size_a - position_a, size_b - position_b) >= percent * (size_a + size_b))

    col = F.col
    hubs = entries.groupBy("gram").agg(F.min(F.struct("position", "node", "size")).alias("hub"))
    pairs = (entries.join(hubs, "gram").where(may_link(col("size"), col("position"), col("hub.size"), col("hub.position")))
             .select(col("node").alias("a"), col("hub.node").alias("b")).where("a <> b").distinct())
    pairs = materialise(spark, pairs, "shingle-hub-pairs")
    links = _verified(spark, pairs, texts, nodes, words, percent)
    groups = connected_components(spark, links, steps=2)

    placed = (entries.select("gram", "node", "size", "position").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # Members of a shingle's largest component are not compared with each other.
    sizes = placed.groupBy("gram", "component").count().groupBy("gram").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
    placed = materialise(spark, placed.join(sizes.where("components > 1").drop("components"), "gram"), "shingle-mixed")
    a, b = placed.where("component <> largest").alias("a"), placed.alias("b")
    across = a.join(b, (col("a.gram") == col("b.gram")) & (col("a.component") != col("b.component")) & may_link(
        col("a.size"), col("a.position"), col("b.size"), col("b.position"))).select(
            F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
    across = across.distinct().join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    more = _verified(spark, across, texts, nodes, words, percent)
    groups = connected_components(spark, groups.select(col("node").alias("a"), col("component").alias("b")).where("a <> b").union(more))

    named = nodes.select("node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    return (members.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
