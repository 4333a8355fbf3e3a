"""Remove long passages that earlier documents already hold.

A passage is repeated if each of its windows of ``min_words`` words is. Most
windows of a corpus are not, so they are not all compared. Texts are cut into
chunks where a rolling gear hash over their words ends in zeros. Those last bits
follow from the latest words alone: an insertion moves only the cuts around it,
and equal windows hold equal chunks. Each window names its longest whole chunk,
and neighbouring windows that name the same one form a stretch.

* A stretch that occurs earlier as a whole is repeated; one digest shows it.
* Other stretches are looked up window by window, if their chunk also occurs
  elsewhere. Each window has its own first holder; parts of a passage may be known
  from different documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowscope.llm import flat
from borrowscope.session import materialise

MIN_WORDS = 50
#: A cut needs so many zero bits, which depend on as many words: chunks have 8 words on average.
_CUT_BITS = 3
#: Texts are taken in blocks of this size, as the arrays made of a block need many times its memory.
_BLOCK_BYTES = 1 << 19


class _Stretches:
    """Hashes of any stretches of a block's words, at a cost that does not depend on their length."""

    def __init__(self, words: np.ndarray):
        self._up, self._down = flat._power_tables(len(words) + 1)
        self._sums = np.append(np.uint64(0), np.cumsum(words * self._up[:len(words)], dtype=np.uint64))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return flat.mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def _cuts(words: np.ndarray) -> np.ndarray:
    """The words after which a chunk ends."""
    gear = words.copy()
    for i in range(1, min(_CUT_BITS, len(words))):
        gear[i:] += words[:-i] << np.uint64(i)
    return np.flatnonzero((gear & np.uint64((1 << _CUT_BITS) - 1)) == 0)


def _first_least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Where the first least one of ``values[low:high]`` stands, for many ranges that hold something."""
    level = np.log2(high - low).astype(np.int64)
    best = np.arange(len(values))
    out = np.zeros(len(low), np.int64)
    for k in range(int(level.max(initial=-1)) + 1):
        here = np.flatnonzero(level == k)
        left, right = best[low[here]], best[high[here] - (1 << k)]
        out[here] = np.where(values[right] < values[left], right, left)
        left, right = best[:-(1 << k)], best[1 << k:]
        best = np.where(values[right] < values[left], right, left)
    return out


def _named_chunks(words: np.ndarray, stretches: _Stretches, windows: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the number of its longest whole chunk, or -1, and the digests of all chunks.

    A chunk is whole if the window also holds the words that its first cut depends on.
    """
    cuts = _cuts(words)
    if len(cuts) < 2:
        return np.full(len(windows), -1), np.zeros(0, np.uint64)
    digests = stretches.hashes(cuts[:-1] + 1, cuts[1:] + 1)
    length = np.minimum(np.diff(cuts), 255).astype(np.uint64)
    low = np.searchsorted(cuts[:-1] - (_CUT_BITS - 1), windows)
    high = np.searchsorted(cuts[1:], windows + min_words)
    whole = high > low
    named = np.full(len(windows), -1)
    named[whole] = _first_least((np.uint64(255) - length) << np.uint64(56) | digests >> np.uint64(8), low[whole], high[whole])
    return named, digests


def _half(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.int64).astype(np.int32)


def _places(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys that deal rows out by place; neighbours stay together, as they compress well."""
    return flat.mix((doc * 1_000_003 + word // 256).view(np.uint64)).view(np.int64)


def _by_digest(digest: np.ndarray, doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of digest, document and word, each place once, and where the rows of each one's digest begin."""
    order = np.lexsort((word, doc, digest))
    digest, doc, word = digest[order], doc[order], word[order]
    other = np.append(True, (digest[1:] != digest[:-1]) | (doc[1:] != doc[:-1]) | (word[1:] != word[:-1]))
    order, digest = order[other], digest[other]
    new = np.append(True, digest[1:] != digest[:-1])
    return order, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _stretch_rows(column: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, first word in the text, words, chunk digest, digest) of all stretches."""
    for first, data, bounds in flat.text_blocks(column, _BLOCK_BYTES):
        start, end, upto = flat.find_words(data, bounds)
        row = np.repeat(np.arange(len(upto) - 1), np.diff(upto))
        windows = np.flatnonzero(np.arange(len(start)) + min_words <= upto[row + 1])
        if not len(windows):
            continue
        words = flat.span_hashes(data, start, end)
        stretches = _Stretches(words)
        named, chunks = _named_chunks(words, stretches, windows, min_words)
        row = row[windows]
        # A window without a whole chunk is a stretch of its own.
        new = np.flatnonzero(np.append(True, (named[1:] != named[:-1]) | (named[1:] < 0) | (row[1:] != row[:-1])))
        last = np.append(new[1:], len(windows)) - 1
        digest = stretches.hashes(windows[new], windows[last] + min_words)
        chunk = np.where(named[new] < 0, digest, np.append(chunks, np.uint64(0))[named[new]])
        yield ((first + row[new]).astype(np.int32), (windows[new] - upto[row[new]]).astype(np.int32),
               (windows[last] - windows[new] + min_words).astype(np.int32), chunk, digest)


def _stretches(min_words: int):
    """Stretches of every text. One that the same batch holds earlier names that document at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            parts = list(_stretch_rows(batch.column("text"), min_words))
            # Texts and parts go as soon as they are done with, so that they do not add to what follows.
            del batch
            if not parts:
                continue
            row, word, size, chunk, digest = (np.concatenate(x) for x in zip(*parts))
            del parts
            doc, key = ids[row], digest.copy()
            del row
            # Inside one document, equal stretches that overlap do not prove each other; their windows are compared.
            order, _ = _by_digest(digest, doc, word)
            new = np.append(True, (digest[order][1:] != digest[order][:-1]) | (doc[order][1:] != doc[order][:-1]))
            offset = word[order] - word[order][np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            close = (offset > 0) & (offset < min_words)
            key[order[close]] = flat.mix(digest[order[close]] + offset[close].astype(np.uint64))

            order, lead = _by_digest(key, doc, word)
            key, doc, word, size, chunk, digest = (x[order] for x in (key, doc, word, size, chunk, digest))
            known = (doc != doc[lead]) | (word >= word[lead] + min_words)
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64), mask=known), pa.array(chunk.view(np.int64), mask=known), pa.array(doc), pa.array(word.astype(np.int32)),
                pa.array(size.astype(np.int32)), pa.array(_half(digest)), pa.array(doc[lead], mask=~known)],
                names=["digest", "chunk", "doc_id", "word", "size", "mark", "source_id"])
    return run


def _asked(min_words: int):
    """All windows of the stretches in ``open``. One that the same batch holds earlier names that document at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            asked = batch.column("open")
            upto_asked = np.append(0, np.cumsum(pa.compute.list_value_length(asked).to_numpy()))
            asked_word, asked_size = (x.to_numpy().astype(np.int64) for x in asked.flatten().flatten())
            parts = []
            for first, data, bounds in flat.text_blocks(batch.column("text"), _BLOCK_BYTES):
                start, end, upto = flat.find_words(data, bounds)
                mine = slice(upto_asked[first], upto_asked[first + len(bounds) - 1])
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(upto_asked[first:first + len(bounds)]))
                count = asked_size[mine] - min_words + 1
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, word = np.repeat(row, count), np.repeat(asked_word[mine], count) + nth
                # Another row with this doc_id may be longer.
                inside = upto[row] + word + min_words <= upto[row + 1]
                row, word = row[inside], word[inside]
                at = upto[row] + word
                parts.append((_Stretches(flat.span_hashes(data, start, end)).hashes(at, at + min_words), ids[first + row], word))
            digest, doc, word = (np.concatenate(x) for x in zip(*parts))
            if not len(digest):
                continue
            order, lead = _by_digest(digest, doc, word)
            digest, doc, word = digest[order], doc[order], word[order]
            known = (doc != doc[lead]) | (word >= word[lead] + min_words)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(known, _places(doc, word), digest.view(np.int64))), pa.array(doc), pa.array(word.astype(np.int32)),
                pa.array(_half(digest)), pa.array(doc[lead], mask=~known)], names=["digest", "doc_id", "word", "mark", "source_id"])
    return run


def _cleaner(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, sources = [], [], []
            found = batch.column("found")
            upto_found = np.append(0, np.cumsum(pa.compute.list_value_length(found).fill_null(0).to_numpy()))
            word, length, mark, source = (x.to_numpy() for x in found.flatten().flatten())
            for first, data, bounds in flat.text_blocks(batch.column("text"), _BLOCK_BYTES):
                start, end, upto = flat.find_words(data, bounds)
                stretches = _Stretches(flat.span_hashes(data, start, end))
                for i in range(len(bounds) - 1):
                    text, mine = data[bounds[i]:bounds[i + 1]], slice(*upto_found[first + i:first + i + 2])
                    at, marks, holders = upto[i] + word[mine], mark[mine], source[mine]
                    upto_word = at + length[mine]
                    # Another row with this doc_id may have other words there.
                    fits = upto_word <= upto[i + 1]
                    fits[fits] = _half(stretches.hashes(at[fits], upto_word[fits])) == marks[fits]
                    size = upto[i + 1] - upto[i]
                    turns = (np.bincount(at[fits] - upto[i], minlength=size + 1) - np.bincount(upto_word[fits] - upto[i], minlength=size + 1))
                    drop = np.cumsum(turns)[:size] > 0
                    if fits.any():
                        keep = np.ones(len(text), bool)
                        edges = np.append(start[upto[i]:upto[i + 1]], bounds[i + 1]) - bounds[i]
                        for a, b in np.flatnonzero(np.diff(np.concatenate([[0], drop.view(np.int8), [0]]))).reshape(-1, 2):
                            keep[edges[a]:edges[b]] = False
                        text = text[keep]
                    texts.append(text.tobytes())
                    removed.append(int(drop.sum()))
                    sources.append(np.unique(holders[fits]))
            text = pa.array(texts, pa.binary()).cast(pa.string())
            text = pa.compute.if_else(batch.column("text").is_valid(), text, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [text if n == "text" else batch.column(n) for n in names]
                + [pa.array(removed, pa.int32()), pa.array(sources, pa.list_(pa.int64()))], names=[*names, "removed_words", "source_ids"])
    return run


def _named_earlier(min_words: int) -> Column:
    """The first document with this digest, if that is another one or holds it well before; else NULL."""
    first = F.first(F.struct("doc_id", "word")).over(Window.partitionBy("digest").orderBy("doc_id", "word"))
    earlier = (first["doc_id"] != F.col("doc_id")) | (F.col("word") >= first["word"] + min_words)
    return F.coalesce("source_id", F.when(earlier, first["doc_id"]))


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, their texts without passages that an earlier document holds.

    A passage of at least ``min_words`` equal words goes where it occurs again,
    in order of doc_id and place; the first holder keeps it. Any earlier documents
    can hold it, also different ones for its parts. Its words are taken out with the
    white space after them. Adds ``removed_words`` and ``source_ids``, holders that
    the removed words were found in. All other columns stay; input columns named
    ``removed_words``, ``source_ids`` or ``found`` are replaced. Rows that share a
    doc_id count as one document; a row without doc_id, text or words stays as it is.
    """
    documents = documents.drop("removed_words", "source_ids", "found")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = "doc_id long, word int, size int, mark int, source_id long"
    stretches = materialise(spark, texts.mapInArrow(_stretches(min_words), f"digest long, chunk long, {place}"), "passage-stretches")
    unknown = stretches.where("source_id is null")
    compared = unknown.withColumn("source_id", _named_earlier(min_words))
    compared = materialise(spark, compared.select("chunk", "doc_id", "word", "size", "mark", "source_id"), "passage-first-holders")

    # Only a chunk in several different stretches can bring windows together.
    shared = unknown.groupBy("chunk").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b").select("chunk")
    open_stretches = (compared.where("source_id is null").join(shared, "chunk", "left_semi")
                      .groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_list(F.struct("word", "size")).alias("open")))
    windows = (texts.join(open_stretches, texts.doc_id == open_stretches.in_doc).select("doc_id", "text", "open")
               .mapInArrow(_asked(min_words), "digest long, doc_id long, word int, mark int, source_id long"))
    windows = windows.withColumn("source_id", _named_earlier(min_words)).withColumn("size", F.lit(min_words))

    columns = ["doc_id", "word", "size", "mark", "source_id"]
    known = stretches.select(columns).union(compared.select(columns)).union(windows.select(columns)).where("source_id is not null")
    found = known.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_list(F.struct(*columns[1:])).alias("found"))
    found = materialise(spark, found, "passage-repeats")
    names = documents.columns
    schema = T.StructType([*documents.schema.fields, T.StructField("removed_words", T.IntegerType()),
                           T.StructField("source_ids", T.ArrayType(T.LongType()))])
    return (documents.join(found, documents.doc_id == found.in_doc, "left").drop("in_doc")
            .mapInArrow(_cleaner(names), schema))
