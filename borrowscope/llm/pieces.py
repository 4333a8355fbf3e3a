"""SentencePiece encoding and decoding: one pass of Viterbi driven by an Aho-Corasick automaton.

The automaton holds all pieces. At every position its output links name the
pieces that end there, longest first, and each relaxes the best path to that
position. For a unigram vocabulary the best path has the highest sum of piece
scores. A BPE vocabulary has no such sum: there a path is admissible only while
each two neighbouring pieces would come out of merging, and exactly one piece
at each position continues an admissible path. So both kinds give the ids that
the vocabulary's own library gives.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
#: Words whose ids a task remembers at least, if it met as many; twice as many at most.
_REMEMBERED = 150_000
_START, _CHARACTER = -1, -2


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; ``byte_ids`` are the ids of the 256 byte pieces, empty if there are none."""

    pieces: list[str]
    scores: list[float]
    special: frozenset[int]
    byte_ids: list[int]
    unknown: int
    merges: bool

    @cached_property
    def encoder(self) -> Encoder:
        """Kept for a worker's next tasks, and gone with the vocabulary when the worker takes up other work."""
        return Encoder(self)


def default_vocabulary() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(path: str, merges: bool = True) -> Vocabulary:
    """Read a SentencePiece model file; ``merges`` tells a BPE vocabulary from a unigram one.

    The model must leave texts as they are but for the space put before them.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    if model.normalize("  A ﬁ") not in (SPACE * 3 + "A" + SPACE + "ﬁ", "   A ﬁ", "  A ﬁ"):
        raise ValueError("the model rewrites texts before it encodes them")
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    in_bytes = {pieces[i]: i for i in ids if model.is_byte(i)}
    special = frozenset(i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    return Vocabulary(pieces, [model.get_score(i) for i in ids], special,
                      [in_bytes[f"<0x{b:02X}>"] for b in range(256)] if in_bytes else [], model.unk_id(), merges)


class _Known(dict):
    """Ids of the segments met lately, as bytes; computes those that are missing."""

    def __init__(self, compute):
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, segment: str) -> bytes:
        ids = self.older.get(segment)
        if ids is None:
            ids = self.compute(segment)
        if len(segment) < 64:
            if len(self) >= _REMEMBERED:
                # Frequent segments come back from here; those not met again are forgotten at the next turn.
                self.older = dict(self)
                self.clear()
            self[segment] = ids
        return ids


class Encoder:
    """Encodes and decodes texts."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        self.v = vocabulary
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.special}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            # With each piece goes what is known of its left neighbours: whether merging would leave both.
            self.automaton.add_word(piece, (len(piece), i, {}))
        self.automaton.make_automaton()
        # Texts fall apart before a space that follows another character, if no piece holds both.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.segments = re.compile(" *[^ ]+| +" if apart else "(?s:.+)").findall
        self.known = _Known(self._segment)
        self.worst = min((vocabulary.scores[i] for i in self.ids.values()), default=0.0) - 10.0
        self.bytes = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            self.bytes[i] = bytes([b])

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging the best-scored neighbours again and again leaves of a short text."""
        parts = list(text)
        while len(parts) > 1:
            found = [(self.v.scores[i], -k) for k in range(len(parts) - 1)
                     if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                break
            k = -max(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging would leave these two pieces side by side; nothing merges with the start or a lone character."""
        pieces = [self.v.pieces[i] for i in (left, right) if i >= 0]
        return self._merged("".join(pieces)) == pieces

    def _bytes_of(self, character: str) -> list[int]:
        return [self.v.byte_ids[b] for b in character.encode()] if self.v.byte_ids else [self.v.unknown]

    def _merging_path(self, text: str) -> list[int]:
        """For each character, the piece that ends there on the admissible path."""
        path = [_CHARACTER] * len(text) + [_START]  # by last character; the start is at -1
        for last, (length, piece, known) in self.automaton.iter(text):
            if path[last] == _CHARACTER:
                left = path[last - length]
                if (fits := known.get(left)) is None:
                    fits = known[left] = self._fits(left, piece)
                if fits:
                    path[last] = piece
        return path

    def _scored_path(self, text: str) -> list[int]:
        """The same for the path with the highest sum of scores."""
        path, best = [_CHARACTER] * len(text), [0.0] + [-math.inf] * len(text)
        matches = self.automaton.iter(text)
        coming = next(matches, None)
        for end in range(1, len(text) + 1):
            best[end] = best[end - 1] + self.worst
            while coming and coming[0] == end - 1:
                length, piece, _ = coming[1]
                if (score := best[end - length] + self.v.scores[piece]) > best[end]:
                    best[end], path[end - 1] = score, piece
                coming = next(matches, None)
        return path

    def _segment(self, text: str) -> bytes:
        """Ids of a stretch of text, by the best path through its pieces."""
        text = text.replace(" ", SPACE)
        path = self._merging_path(text) if self.v.merges else self._scored_path(text)
        ids, end = [], len(text)
        while end:
            piece = path[end - 1]
            if piece >= 0:
                ids.append(piece)
                end -= len(self.v.pieces[piece])
            else:
                ids += reversed(self._bytes_of(text[end - 1]))
                end -= 1
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        segments = self.segments(" " + text.replace(SPACE, " ")) if text else ()
        return np.frombuffer(b"".join(map(self.known.__getitem__, segments)), np.int32)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids))
        return text[1:].decode(errors="replace") if text[:1] == b" " else text.decode(errors="replace")


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every document.

    NULL and empty texts have no tokens. All columns stay; input columns of
    those names are replaced. Characters without a piece become byte pieces, or
    the unknown piece if the vocabulary has no bytes.
    """
    documents = documents.drop("token_ids", "n_tokens")
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
                sizes = [len(i) for i in ids]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *sizes]).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(sizes, pa.int32())],
                                                 names=[*part.schema.names, "token_ids", "n_tokens"])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                                                   T.StructField("n_tokens", T.IntegerType())]))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, into: str = "decoded") -> DataFrame:
    """Add the text of ``token_ids``; NULL ids give NULL.

    The text is the encoded one, but for U+2581, which the vocabulary cannot
    tell from a space, and characters that became the unknown piece. An input
    column of the name ``into`` is replaced.
    """
    encoded = encoded.drop(into)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [None if not i.is_valid else encoder.decode(i.values.to_numpy(zero_copy_only=False).tolist())
                         for i in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, into])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(into, T.StringType())]))
