"""Token counts that follow edits without encoding whole texts again.

A text is split into pre-tokens, which are encoded independently. Every few
pre-tokens are a leaf of a segment tree that holds characters and tokens; inner
nodes hold sums. An edit finds its leaves by going down the tree, encodes
them anew with the leaf before them, on to the first old leaf boundary that is
a boundary again, and updates the sums above.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 32
_REMEMBERED = 1_000_000


def default_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Counts(dict):
    """Tokens of each pre-token met so far."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> int:
        count = len(self.encode(piece))
        if len(piece) < 64:
            self[piece] = count
        return count


class Counter:
    """Counts tokens of pre-tokens; built once in each task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        import tiktoken
        self.split = regex.compile(pattern)
        self.counts = _Counts(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary)

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of every leaf of a text."""
        pieces = self.split.findall(text)
        chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
        tokens = np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces))
        if len(self.counts) > _REMEMBERED:
            self.counts.clear()
        at = np.arange(0, len(pieces), LEAF)
        return (np.add.reduceat(chars, at).tolist(), np.add.reduceat(tokens, at).tolist()) if len(pieces) else ([], [])


class TokenTree:
    """A segment tree over leaves; node ``i`` holds the sums of nodes ``2i`` and ``2i + 1``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(0, (len(chars) - 1).bit_length())
        self.used = max(1, len(chars))
        self.chars, self.tokens = ([0] * self.size + x + [0] * (self.size - len(x)) for x in (chars, tokens))
        for sums in (self.chars, self.tokens):
            for i in range(self.size - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]

    def find(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character and where it begins; the last one for the text's end."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if offset >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Replace a leaf and update the sums above it."""
        node = leaf + self.size
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def before(self, leaf: int) -> int | None:
        """The nearest earlier leaf that holds something."""
        return next((i for i in range(leaf - 1, -1, -1) if self.chars[i + self.size]), None)


def apply_edit(tree: TokenTree, counter: Counter, text: str, start: int, removed: int, inserted: str) -> tuple[str, int]:
    """Replace ``removed`` characters at ``start``; the new text and how many characters were encoded.

    Offsets beyond the text are moved to its end.
    """
    start = min(max(start, 0), len(text))
    removed = min(max(removed, 0), len(text) - start)
    new = text[:start] + inserted + text[start + removed:]
    shift = len(inserted) - removed
    first, begin = tree.find(start)
    # A pre-token can depend on the next characters, so one whole leaf before the edit is encoded too.
    for _ in range(2):
        if (earlier := tree.before(first)) is not None:
            first, begin = earlier, begin - tree.chars[earlier + tree.size]
    last, end = first, begin + tree.chars[first + tree.size]
    position = begin
    tokens = 0

    def next_leaf_while(behind) -> None:
        nonlocal last, end
        while last + 1 < tree.used and behind():
            last += 1
            end += tree.chars[last + tree.size]

    next_leaf_while(lambda: end < start + removed)
    for piece in counter.split.finditer(new, begin):
        next_leaf_while(lambda: end + shift < position)
        if end + shift == position:
            break
        position = piece.end()
        tokens += counter.counts[piece.group()]
    else:
        next_leaf_while(lambda: True)
    tree.put(first, position - begin, tokens)
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    return new, position - begin


_counters: dict[int, Counter] = {}


def _counter(ranks) -> Counter:
    """The task's counter; a worker process keeps it for its next tasks."""
    if id(ranks.value) not in _counters:
        _counters.clear()
        _counters[id(ranks.value)] = Counter(ranks.value)
    return _counters[id(ranks.value)]


_TREE = [T.StructField("leaf_chars", T.ArrayType(T.IntegerType())), T.StructField("leaf_tokens", T.ArrayType(T.IntegerType())),
         T.StructField("n_tokens", T.LongType())]


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int32()))


def count_tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``n_tokens`` and the leaves of the token tree, ``leaf_chars`` and ``leaf_tokens``.

    NULL and empty texts have no leaves and no tokens. All columns stay; input
    columns of those names are replaced.
    """
    documents = documents.drop(*(f.name for f in _TREE))
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            leaves = [counter.leaves(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, _lists([c for c, _ in leaves]), _lists([t for _, t in leaves]), pa.array([sum(t) for _, t in leaves], pa.int64())],
                names=[*batch.schema.names, *(f.name for f in _TREE)])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, *_TREE]))


def recount_edited(counted: DataFrame, ranks: dict[bytes, int], edits: str = "edits") -> DataFrame:
    """Apply each row's edits to its text and its token tree.

    ``counted`` comes from :func:`count_tokens` and has a column of edits,
    array<struct<start int, removed int, inserted string>>, applied in order, each to
    the text that the one before it left. Offsets beyond the text mean its end;
    NULL edits and NULL insertions change nothing or insert nothing. Text,
    leaves and n_tokens are those after the edits; ``encoded_chars`` tells how
    many characters were encoded for them. All other columns stay.
    """
    counted = counted.drop("encoded_chars")
    shared = counted.sparkSession.sparkContext.broadcast(ranks)
    names = counted.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            changed = {"text": [], "leaf_chars": [], "leaf_tokens": [], "n_tokens": []}
            encoded = []
            for text, chars, tokens, own in zip(*(batch.column(c) for c in ("text", "leaf_chars", "leaf_tokens", edits))):
                text, own, total = text.as_py(), [e for e in own.as_py() or () if e], 0
                tree = TokenTree(chars.as_py() or [], tokens.as_py() or [])
                for e in own:
                    text, more = apply_edit(tree, counter, text or "", e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                    total += more
                used = [i for i in range(tree.size, 2 * tree.size) if tree.chars[i]]
                for column, value in zip(changed.values(), (text, [tree.chars[i] for i in used], [tree.tokens[i] for i in used], tree.tokens[1])):
                    column.append(value)
                encoded.append(total)
            new = {"text": pa.array(changed["text"], pa.string()), "leaf_chars": _lists(changed["leaf_chars"]),
                   "leaf_tokens": _lists(changed["leaf_tokens"]), "n_tokens": pa.array(changed["n_tokens"], pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names] + [pa.array(encoded, pa.int64())],
                                             names=[*names, "encoded_chars"])

    return counted.mapInArrow(run, T.StructType([*counted.schema.fields, T.StructField("encoded_chars", T.LongType())]))
