"""Alignment of two tokenizers over whole documents, with corpus-wide counts of linked tokens.

Token ends that both tokenizers share cut a text into groups; each token of one tokenizer is linked with those of the other in its group.
Neither tokenizer joins a space to what stands before it, so texts fall apart there and each distinct stretch of a
batch is encoded and aligned once.

A first pass counts in how many documents each pair of ids is linked. The counts
go into dense vectors under a minimal perfect hash. A second pass aligns the
documents again and looks the counts up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowscope.llm.edits import PATTERN
from borrowscope.llm.pair_table import KeyCounts, count_keys
from borrowscope.session import materialise

SPACE = "▁"
#: Distinct pairs that one lookup table may hold (16 bytes each); more are looked up in turns.
MOST_PAIRS = 8_000_000
#: Characters of text that are aligned together.
_BLOCK = 4_000_000
#: Stretches that are encoded as one text.
_JOINED = 2000
#: A stretch ends before a space that follows something else than white space.
_STRETCHES = re.compile(r"\s*+(?:\S++(?:[^\S ]\s*+)?+)++|\s++").findall


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the SentencePiece tokenizer in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(tokenizer: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE tokenizer in JSON, whose ids must follow its merges so that they can serve as ranks."""
    model, letters = json.loads(tokenizer)["model"], _byte_letters()
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this tokenizer do not follow its merges")
    # Special tokens are no byte-level texts and belong to no merge.
    ids = {*merged, *(model["vocab"][letter] for letter in letters)}
    return {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items() if i in ids}


@dataclass
class Stretches:
    """Aligned stretches: sums for each, and their linked pairs of ids, ``pairs[bounds[i]:bounds[i + 1]]`` for stretch i."""

    sums: np.ndarray  # tokens of A, tokens of B, groups, links
    whole: np.ndarray  # whether both tokenizers give the stretch back
    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray
    groups: list[str]


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class Aligner:
    """Encodes and aligns stretches of text; built once in each task."""

    def __init__(self, byte_level: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        ranks = read_ranks(byte_level)
        self.a = Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in pieces]
        self.lone_space = self.b.piece_to_id(SPACE)
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)]

    def _encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Ids of both tokenizers for texts that begin with a space; None where one does not give the text back."""
        own = map(self.a.encode_ordinary, texts)
        # The model puts a space before every text but an empty one.
        other = [ids or [self.lone_space] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        same = lambda tokens, ids, text: b"".join(map(tokens.__getitem__, ids)) == text
        return [(a, b) if same(self.a_bytes, a, raw) and same(self.b_bytes, b, raw) else None for a, b, raw in zip(own, other, map(str.encode, texts))]

    def _encode_joined(self, stretches: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """All ids of both tokenizers in order, and which stretches both give back; the others have no ids.

        Many stretches are encoded as one text. White space at a stretch's end could join the next one, so it ends the text.
        """
        cuts = [i + 1 for i, s in enumerate(stretches) if s[-1].isspace()]
        cuts = sorted({*range(0, len(stretches), _JOINED), *cuts, len(stretches)})
        whole, ids = np.ones(len(stretches), bool), ([], [])
        for first, end, found in zip(cuts, cuts[1:], self._encode(["".join(stretches[a:b]) for a, b in zip(cuts, cuts[1:])])):
            each = [found] if found or end - first == 1 else self._encode(stretches[first:end])
            whole[first:end] = [e is not None for e in each] if len(each) > 1 else found is not None
            for own in filter(None, each):
                for all_ids, more in zip(ids, own):
                    all_ids.append(np.array(more, np.int64))
        return [np.concatenate([np.zeros(0, np.int64), *i]) for i in ids], whole

    def align(self, stretches: list[str], spelled: bool) -> Stretches:
        """Align distinct stretches that begin with a space; ``spelled`` asks for their groups as text."""
        ids, whole = self._encode_joined(stretches)
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        last = np.cumsum(np.where(whole, pc.binary_length(pa.array(stretches, pa.string()).cast(pa.binary())).to_numpy(), 0))
        where = [np.searchsorted(last, e) for e in ends]
        sizes = [np.bincount(w, minlength=len(stretches)) for w in where]
        common = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(common, e) for e in ends]
        tokens = [np.bincount(g, minlength=len(common)) for g in group]
        home = np.zeros(len(common), np.int64)
        home[group[0]] = where[0]
        links = np.zeros(len(stretches), np.int64)
        np.add.at(links, home, tokens[0] * tokens[1])
        sums = np.stack([*sizes, np.bincount(home, minlength=len(stretches)), links])

        # Within a group, an id counts once with the number of times it occurs.
        distinct = [np.unique(g << 32 | i, return_counts=True) for g, i in zip(group, ids)]
        (a, a_times), (b, b_times) = distinct
        b_in_group = np.bincount(b >> 32, minlength=len(common))
        b_start = np.cumsum(b_in_group) - b_in_group
        partners = b_in_group[a >> 32]
        left = np.repeat(np.arange(len(a)), partners)
        right = b_start[a[left] >> 32] + _spread(partners)
        pairs = (a[left] & 0xFFFFFFFF) * len(self.b_bytes) + (b[right] & 0xFFFFFFFF)
        bounds = np.searchsorted(home[a[left] >> 32], np.arange(len(stretches) + 1))
        return Stretches(sums, whole, pairs, a_times[left] * b_times[right], bounds, self._spell(ids, tokens, sums[2]) if spelled else [])

    @staticmethod
    def _spell(ids: list[np.ndarray], tokens: list[np.ndarray], groups: np.ndarray) -> list[str]:
        """The groups of each stretch as ``a1,a2|b1;a3|b2,b3``."""
        a, b = (iter(map(str, i.tolist())) for i in ids)
        spelled = iter([f"{next(a)}|{next(b)}" if m == n == 1 else
                        f"{','.join([next(a) for _ in range(m)])}|{','.join([next(b) for _ in range(n)])}"
                        for m, n in zip(*(t.tolist() for t in tokens))])
        return [";".join([next(spelled) for _ in range(n)]) for n in groups.tolist()]

    def blocks(self, column: pa.Array, spelled: bool) -> Iterator[tuple[list[list[int]], Stretches]]:
        """For consecutive texts: the numbers of each one's stretches, and the stretches of all."""
        texts, numbers, size = [], {}, 0
        for text in column:
            text = text.as_py()
            found = _STRETCHES(" " + text) if text else []
            texts.append([numbers.setdefault(s, len(numbers)) for s in found])
            size += len(text or "")
            if size > _BLOCK:
                yield texts, self.align(list(numbers), spelled)
                texts, numbers, size = [], {}, 0
        if texts:
            yield texts, self.align(list(numbers), spelled)


_aligners: dict[int, Aligner] = {}


def _aligner(files) -> Aligner:
    """The task's aligner; a worker process keeps it for its next tasks."""
    if id(files.value) not in _aligners:
        _aligners.clear()
        _aligners[id(files.value)] = Aligner(*files.value)
    return _aligners[id(files.value)]


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(back, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count_pairs(files):
    """In how many documents of a partition each pair is linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, total = _aligner(files), (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            for texts, stretches in aligner.blocks(batch.column("text"), False):
                texts = [list(set(t)) for t in texts if stretches.whole[t].all()]
                own = np.fromiter(chain.from_iterable(texts), np.int64, sum(map(len, texts)))
                documents = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                pairs = stretches.bounds[own + 1] - stretches.bounds[own]
                keys = stretches.pairs[np.repeat(stretches.bounds[own], pairs) + _spread(pairs)]
                # A stable sort leaves equal pairs of one document side by side.
                order = np.argsort(keys, kind="stable")
                keys, documents = keys[order], np.repeat(documents, pairs)[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (documents[1:] != documents[:-1])
                total = _merge([total, np.unique(keys[new], return_counts=True)])
                if len(total[0]) > MOST_PAIRS // 4:
                    yield _pair_batch(total)
                    total = (total[0][:0], total[1][:0])
        yield _pair_batch(total)
    return run


def _pair_batch(total: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(t) for t in total], names=["key", "n"])


_FIELDS = ["doc_id", "text", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_SCHEMA = "doc_id long, text string, groups string, " + ", ".join(f"{c} long" for c in _FIELDS[3:])


def _look_up(files, table, parts: int, part: int, keep_text: bool):
    """Align documents and add the counts of those pairs that the table is for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files)
        counts, best = table.value
        for batch in batches:
            first = 0
            for texts, stretches in aligner.blocks(batch.column("text"), part == 0):
                first_ids = stretches.pairs // len(aligner.b_bytes)
                found = np.where(first_ids % parts == part, counts.get(stretches.pairs), 0)
                highest = (found > 0) & (found == best[first_ids])
                running = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(np.stack([highest, found]) * stretches.times, axis=1)], axis=1)
                sums = np.concatenate([stretches.sums, np.diff(running[:, stretches.bounds], axis=1)])
                texts = [np.array(t if stretches.whole[t].all() else [], np.int64) for t in texts]
                own = np.stack([sums[:, t].sum(axis=1) for t in texts])
                rows = batch.slice(first, len(texts))
                first += len(texts)
                if part:
                    before = [rows.column(c) for c in _FIELDS[2:7]]
                    own[:, 4:] += np.stack([rows.column(c).to_numpy() for c in _FIELDS[7:]], axis=1)
                else:
                    before = [pa.array([";".join([stretches.groups[s] for s in t.tolist()]) for t in texts], pa.string()), *map(pa.array, own[:, :4].T)]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), rows.column("text") if keep_text else pa.nulls(len(texts), pa.string()),
                    *before, *map(pa.array, own[:, 4:].T)], names=_FIELDS)
    return run


def _with_best(counts: KeyCounts, first_ids: int, second_ids: int) -> tuple[KeyCounts, np.ndarray]:
    """The table with the highest count of each first id."""
    best = np.zeros(first_ids, np.int64)
    np.maximum.at(best, counts.keys // second_ids, counts.counts)
    return counts, best


def align_tokenizers(spark: SparkSession, documents: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """One row per document: how a byte-level (A) and a SentencePiece tokenizer (B) cut a space and its text.

    Takes doc_id and text; other columns are ignored. ``groups`` lists the ids of both in each group,
    ``a1,a2|b1;a3|b2,b3``. n_a, n_b, n_groups and n_links count tokens, groups and links. A pair's count
    is the number of documents that link it; ``count_sum`` adds it up over all links, and ``n_best`` counts the links than which their A
    id has no more frequent one. Names of special tokens in a text are ordinary text. NULL and empty texts, and texts that one of the
    tokenizers does not give back byte for byte, have no tokens: empty groups and zeros. Repeated rows count each time. An empty
    table gives an empty result.

    ``byte_level`` is a tokenizers JSON file, ``sentence_pieces`` a model file that only puts a space before texts.
    """
    with open(byte_level, encoding="utf-8") as tokenizer, open(sentence_pieces, "rb") as model:
        content = tokenizer.read(), model.read()
    aligner = Aligner(*content)
    if any(b" " in piece.lstrip(b" ") for piece in aligner.b_bytes):
        raise ValueError("a piece of this model has a space after other characters")
    first_ids, second_ids = len(aligner.a_bytes), len(aligner.b_bytes)
    files = spark.sparkContext.broadcast(content)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = materialise(spark, rows.mapInArrow(_count_pairs(files), "key long, n long"), "linked-pairs")
    parts = pairs.select("key").distinct().count() // MOST_PAIRS + 1
    for part in range(parts):
        own = pairs.where(F.floor(F.col("key") / second_ids) % parts == part) if parts > 1 else pairs
        table = spark.sparkContext.broadcast(_with_best(count_keys(own), first_ids, second_ids))
        more = part + 1 < parts
        rows = rows.mapInArrow(_look_up(files, table, parts, part, more), _SCHEMA)
        if more:
            rows = materialise(spark, rows, "aligned-documents")
    return rows.drop("text")
