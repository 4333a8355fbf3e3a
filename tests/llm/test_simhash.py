"""SimHash groups against brute force on made-up texts and fingerprints."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from borrowscope.llm import simhash


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest row that links reach, for each row."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(len(prints)):
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[b], changed = group[a], True
    return group


def test_documents(spark):
    rng = random.Random(2)
    words = lambda n: [("%x" % rng.getrandbits(20)) for _ in range(n)]
    texts = [" ".join(words(rng.choice([1, 2, 3, 5, 40]))) for _ in range(40)]
    long = words(400)
    for _ in range(40):
        near = list(long)
        near[rng.randrange(400)] = "other"
        texts.append(" ".join(near))
    texts += [None, "", " \n", texts[3].upper(), "É é", "x " * 70_000, texts[4]]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    result = {r["doc_id"]: r for r in simhash.simhash_groups(spark, spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    assert [int(result[i]["fingerprint"], 16) for i in range(len(rows))] == prints
    assert all(len(r["fingerprint"]) == 16 for r in result.values())
    assert [result[i]["component_id"] for i in range(len(rows))] == components(prints)


def test_every_near_pair_meets_at_an_anchor(spark):
    rng = random.Random(4)
    prints = []
    for _ in range(60):
        centre = rng.getrandbits(64)
        prints += [centre] + [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(4)]
    chain = [0, 7, 63, 511 << 40 | 63, 7 << 40 | 63]
    prints = sorted(set(prints + chain))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {r["node"]: r["component"] for r in simhash._linked(spark, nodes).collect()}
    expected = components(prints)
    got = [found.get(p, p) for p in signed]
    same = {}
    assert all(same.setdefault(e, g) == g for e, g in zip(expected, got)) and len(set(got)) == len(set(expected))


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert simhash.simhash_groups(spark, spark.createDataFrame([], schema)).collect() == []
    rows = simhash.simhash_groups(spark, spark.createDataFrame([(None, "a b c"), (7, "A b C"), (7, "a b c"), (None, "z")], schema)).collect()
    assert sorted((r["component_id"] is None, r["component_id"]) for r in rows) == [(False, 7)] * 3 + [(True, None)]
