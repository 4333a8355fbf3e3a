"""Alignment of two tokenizers against whole texts encoded by their own libraries, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from borrowscope.llm import alignment, pair_table

SCHEMA = "doc_id long, text string, n_a string"


def brute(texts):
    """Groups and links of every text from the encodings of the whole text."""
    files = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    found = []
    for text in texts:
        groups = []
        if text:
            own = [(t, bytes(letters[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids]
            other = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text)]
            if all(b"".join(t for _, t in tokens) == (" " + text).encode() for tokens in (own, other)):
                left, right, ends = [], [], [0, 0]
                own, other = iter(own), iter(other)
                for token, raw in own:
                    left.append(token)
                    ends[0] += len(raw)
                    while ends[1] < ends[0]:
                        token, raw = next(other)
                        right.append(token)
                        ends[1] += len(raw)
                    if ends[0] == ends[1]:
                        groups.append((left, right))
                        left, right = [], []
        found.append(groups)
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in found]
    counts = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(";".join(f"{','.join(map(str, l))}|{','.join(map(str, r))}" for l, r in groups), sum(len(l) for l, _ in groups), sum(len(r) for _, r in groups),
             len(groups), len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own)) for groups, own in zip(found, links)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    pieces = ["the", "Lösung", "über", "déjà", "naïve", "don't", "1234", "x=3;", "\n", "\n\n  ", "\t", "  ", "日本語", "🙂", "end.", "(a)", " ", "<|endoftext|>", "<s>", "\x1c", "\r\n"]
    made = ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return made + [None, "", " ", "  ", "a ", " a", "a▁b", "=" * 5000, "x" * 3001 + " " * 70, made[0], "\x00", "word " * 20_000]


def check(spark, texts):
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    result = sorted(alignment.align_tokenizers(spark, rows, *alignment.default_tokenizers()).collect())
    for row, expected in zip(result, brute(texts), strict=True):
        assert tuple(row)[1:] == expected, repr(texts[row["doc_id"]])


def test_alignment_equals_whole_texts(spark, texts):
    check(spark, texts)


def test_many_pairs_are_looked_up_in_turns(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "MOST_PAIRS", 100)
    monkeypatch.setattr(alignment, "_BLOCK", 500)
    check(spark, texts[:60])


def test_no_documents(spark):
    assert alignment.align_tokenizers(spark, spark.createDataFrame([], SCHEMA), *alignment.default_tokenizers()).collect() == []


def test_perfect_hash_is_minimal(spark, monkeypatch):
    monkeypatch.setattr(pair_table, "GROUP", 1000)
    keys = np.unique(np.random.default_rng(3).integers(0, 2**40, 5000))
    frame = spark.createDataFrame([(int(k), i % 7) for i, k in enumerate(keys)] * 3, "key long, n long")
    counts = pair_table.count_keys(frame)
    assert sorted(counts.index.find(keys).tolist()) == list(range(len(keys)))
    assert counts.get(keys).tolist() == [3 * (i % 7) for i in range(len(keys))]
    assert not counts.get(keys + 2**41).any()
