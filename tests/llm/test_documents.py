"""Operators over documents, against brute force on small made-up rows."""

import hashlib
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from borrowscope.llm import shingles
from borrowscope.llm.fingerprints import fingerprint, fingerprint_edits, likeness
from borrowscope.llm.mixing import mix_sources, take_mix
from borrowscope.llm.shingles import near_duplicate_groups
from borrowscope.llm.substrings import remove_repeated_passages
from corpus_pipeline import STAGES, keep_one_of_each_group

SCHEMA = "doc_id long, text string, source string, removed_words string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: fresh ones, exact and near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    texts = [words(rng, rng.choice([1, 3, 4, 5, 30, 200])) for _ in range(60)]
    passage = words(rng, 80)
    for i in range(25):
        near = texts[20].split() if len(texts[20].split()) > 60 else words(rng, 150).split()
        texts[20] = " ".join(near)
        near[rng.randrange(len(near))] = f"new{i}"
        near[rng.randrange(len(near))] = f"other{i}"
        texts.append(" ".join(near))
        texts.append(f"{words(rng, 20)} {passage}\n{words(rng, 15)}")
    texts += [texts[5].upper(), texts[5], "", " \n\t", None, "x" * 30_000, "same " * 3000]
    rows = [(i, t, ["a", "b", "c", None][i % 4], "kept name") for i, t in enumerate(texts)]
    return rows + [(None, texts[7], "a", None), (3, texts[3], "d", None)]


def brute_groups(rows):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicate_groups(spark, rows):
    known = [r for r in rows if r[0] is not None]
    out = near_duplicate_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    assert {r[0]: (r[1], r[2]) for r in out if r[0] is not None} == brute_groups(known)
    assert near_duplicate_groups(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_link_when_all_their_shingles_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_HOT", 0)
    monkeypatch.setattr(shingles, "_SALTS", 2)
    rng = random.Random(5)
    rows = []
    for i in range(0, 40, 2):  # made-up pairs that differ in their last word
        text = words(rng, 60)
        rows += [(i, text, "a", None), (i + 1, f"{text} more", "a", None)]
    out = near_duplicate_groups(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == {i: i - i % 2 for i in range(40)}


def test_repeated_passages_go_from_all_but_the_first_document(spark, rows):
    out = remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "source", "removed_words", "source_ids"]
    out = {r["doc_id"]: r for r in out.collect() if r["doc_id"] not in (None, 3)}
    holders = {}
    for i, text, *_ in rows:
        if i not in out or i >= len(rows) - 3:  # the last text repeats itself
            continue
        w = (text or "").split()
        repeated = set()
        for k in range(len(w) - 49):
            if holders.setdefault(tuple(w[k:k + 50]), i) != i:
                repeated |= set(range(k, k + 50))
        left = (out[i]["text"] or "").split()
        assert left == [x for k, x in enumerate(w) if k not in repeated]
    assert out[next(i for i, t, *_ in rows if t is None)]["text"] is None
    assert remove_repeated_passages(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(9)
    a, b, c = (words(rng, 60) for _ in range(3))  # made-up words
    rows = [(1, a), (1, a), (2, f"{a} more"), (None, a), (None, b), (None, b), (None, f"{b} more"), (3, c)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    out = keep_one_of_each_group(spark, documents, "").collect()
    assert sorted(r["doc_id"] or 0 for r in out) == [0, 1, 3]


def test_a_passage_goes_whichever_earlier_document_holds_it(spark):
    p = words(random.Random(8), 60).split()  # made-up words
    texts = [p[:45], p[14:], p, p, ["same"] * 300]
    rows = [(i, " ".join(t), "a", None) for i, t in enumerate(texts)]
    out = remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["removed_words"] for r in out} == {0: 0, 1: 0, 2: 0, 3: 60, 4: 250}


def test_every_repeated_window_goes(spark):
    rng = random.Random(12)
    shared = [rng.choices("abcdefghij", k=rng.randint(5, 40)) for _ in range(12)]  # made-up words
    texts = []
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.7 else rng.choices("abcdefghijklmnop", k=9) for _ in range(rng.randint(0, 8))]
        texts.append([w for part in parts for w in part[rng.randint(0, 2):]])
    texts += [["a", "b", "c"] * 40, ["x"] + ["a", "b", "c"] * 40, texts[70] * 3, texts[70] * 3]
    out = remove_repeated_passages(spark, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(5), 12)
    out, first = {r["doc_id"]: r for r in out.collect()}, {}
    for i, text in enumerate(texts):
        repeated = set()
        for k in range(len(text) - 11):
            doc, word = first.setdefault(tuple(text[k:k + 12]), (i, k))
            if doc != i or k >= word + 12:
                repeated |= set(range(k, k + 12))
        assert (out[i]["text"].split(), out[i]["removed_words"]) == ([w for k, w in enumerate(text) if k not in repeated], len(repeated))


def test_mix_meets_its_targets(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    schedule, taken = mix_sources(spark, documents, block_words=16)
    out = taken.toPandas()
    assert len(out) == len(rows) and (out["taken"] <= 2 * out["size"]).all()
    by_source = out.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(1.5 * out["size"].sum())
    assert (by_source["taken"] - by_source["target"]).abs().max() <= 1
    open_sources = by_source[by_source["target"] < 2 * by_source["size"] - 1e-6]
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    levels = [r.target / weights[s if isinstance(s, str) else None] for s, r in open_sources.iterrows()]
    assert np.ptp(levels) < 1e-6 * max(levels)
    assert schedule.agg(F.sum("words")).first()[0] == out["taken"].sum()
    mixed = take_mix(spark, documents, block_words=16)
    assert mixed.columns == documents.columns
    assert abs(sum(len(r["text"].split()) for r in mixed.collect()) - out["taken"].sum()) <= 2
    assert mix_sources(spark, documents.limit(0))[1].count() == 0
    positions = {(r["position"], r["doc_id"]) for r in schedule.collect()}
    assert {(p, r.doc_id) for r in taken.collect() for p in r["positions"]} == positions


def test_the_mix_is_in_schedule_order_and_keeps_white_space(spark):
    text = lambda i: f" \n{i} " + "\tw  w\n" * 50
    rows = [(i, text(i), "ab"[i % 2], 1, 2, 3) for i in range(200)]  # made-up texts
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, copy int, `row` int")
    mixed = take_mix(spark, documents, weights=(3.0, 1.0), volume=0.6, block_words=101).collect()
    assert all(text(r["doc_id"]).startswith(r["text"]) and (r["size"], r["copy"], r["row"]) == (1, 2, 3) for r in mixed)
    for first in range(0, len(mixed) - 20, 20):  # a: 90 documents, b: 30
        assert 13 <= sum(r["source"] == "a" for r in mixed[first:first + 20]) <= 17


def test_stages_keep_columns_and_take_odd_rows(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, words(rng, 70), "a", 1, "kept") for i in range(30)] + [(None, None, None, None, None), (3, "", "b", 0, "kept"), (4, "w " * 9000, None, 5, None)]
    clashing = ["n", "gone", "document_key", "quality_score", "removed_words", "found", "_size", "size", "place", "component_id", "row.text"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, extra string")
    documents = documents.select("*", *(F.col("extra").alias(c) for c in clashing))
    labels = [(i, i % 2) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in STAGES:
        for docs in (documents.drop("n_chars") if name == "source mix" else documents, documents.limit(0)):
            out = stage(spark, docs, str(tmp_path))
            if name != STAGES[-1][0]:
                assert out.columns == docs.columns
                assert all(r["n"] == r["extra"] == r["quality_score"] == r["row.text"] for r in out.collect())
            else:
                assert out.count() == docs.count()


def brute_anchors(text):
    """(position, code) of all anchors, with the hash chained over strings and then over the two numbers."""
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    found = [w.encode() for w in re.split("[ \t-\r]+", text) if w]
    if 0 < len(found) < 4:
        return [(0, xxh64_intdigest(b" ".join(found), 42) & 0xFFFFFFFF)]
    pairs = [signed(xxh64_intdigest(b, xxh64_intdigest(a, 42))) for a, b in zip(found, found[1:])]
    return [(i, xxh64_intdigest(struct.pack("<q", z), xxh64_intdigest(struct.pack("<q", x), 42)) & 0xFFFFFFFF)
            for i, (x, y, z) in enumerate(zip(pairs, pairs[1:], pairs[2:])) if y >= min(x, z)]


def test_fingerprints(spark, rows):
    out = fingerprint_edits(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    texts = {}
    for i, text, *_ in rows:
        texts.setdefault(i, []).append(text or "")
    ids = sorted(i for i in texts if i is not None)
    after = {i: min(texts[n]) for i, n in zip(ids, ids[1:] + ids[:1])}
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    left = sorted(((i is not None, i or 0), len(t)) for i, own in texts.items() for t in own)
    assert sorted(((r["doc_id"] is not None, r["doc_id"] or 0), r["n_chars"]) for r in out) == left
    for r in out:
        text = next(t for t in texts[r["doc_id"]] if len(t) == r["n_chars"])
        following = after.get(r["doc_id"])
        cut = len(text) // 4
        edited = text[:len(text) - cut] + (following or "")[:cut]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, beyond = ({c for _, c in brute_anchors(t or "")} for t in (text, edited, following))
        assert [tuple(a) for a in r["anchors"]] == brute_anchors(text)
        assert r["fingerprint"] == "".join(f"{c:08X}" for c in sorted(own)[:64])
        assert r["edited_fingerprint"] == "".join(f"{c:08X}" for c in sorted(changed)[:64])
        assert r["near_edited"] == pytest.approx(share(own, changed))
        assert r["near_next"] == pytest.approx(0.0 if following is None else share(own, beyond))
    pair = spark.createDataFrame([("one two three four five six", "zero one two three four five six")], "a string, b string")
    assert pair.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()[0] > 0.5
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []
