"""Classifier, tokenizer, vector search and sharding on small made-up rows."""

import gc
import random
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from borrowscope.llm import flat
from borrowscope.llm.components import connected_components
from borrowscope.llm.pieces import SPACE, Encoder, Vocabulary, decode_documents, default_vocabulary, encode_documents, load_vocabulary
from borrowscope.llm.quality import fit_additive, score_quality, text_features, train_quality_model
from borrowscope.llm.sharding import lookup_table, place_on_shards
from borrowscope.llm.vectors import nearest_vectors


def test_pairwise_interaction_is_learnt():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_additive(x[:4000], y[:4000], n_pairs=1)
    assert model.pairs == [(0, 1)]
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95
    assert fit_additive(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_of_held_out_documents(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choices(["the", "river", "slowly", "turns", "north,", "and", "people", "walk."], k=rng.randint(20, 80)))
    rows = [(i, plain() if i % 2 else plain().upper().replace(" ", "$$ "), i % 2) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, ""), (901, "w " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5000, 1), (7, None)], "doc_id long, quality int")
    model = train_quality_model(documents, labels, F.col("doc_id") % 4 != 0)
    out = {r["doc_id"]: r["quality_score"] for r in score_quality(documents, model).collect()}
    assert len(out) == 403 and all(0 <= s <= 1 for s in out.values())
    assert all((out[i] >= 0.5) == bool(q) for i, _, q in rows if i % 4 == 0)


def test_memory_of_text_features():
    """A batch of 8 MB of text needs a few times the memory of one small block."""
    texts = pa.array(["many short words, and a line\n" * 40] * 7000)
    first = text_features(texts.slice(0, 1000))
    tracemalloc.start()
    features = text_features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
    assert (features == first[0]).all()


def test_memory_of_word_hashes():
    """Hashes of 2 MB of words take little more memory than the words, and do not depend on where a word stands."""
    data = np.frombuffer(b"several words of a text " * 90_000, np.uint8)
    start, end, _ = flat.find_words(data, np.array([0, len(data)]))
    flat.span_hashes(data[:100], start[:5], end[:5])
    tracemalloc.start()
    hashes = flat.span_hashes(data, start, end)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20
    assert (hashes.reshape(-1, 5) == hashes[:5]).all() and len(set(hashes[:5].tolist())) == 5


def test_memory_of_remembered_words():
    """An encoder that met 600,000 distinct words keeps the latest and gives the same ids again."""
    encoder = Encoder(Vocabulary([SPACE, *"0123456789", "<unk>"], [-1.0] * 12, frozenset([11]), [], 11, False))
    first = encoder.encode("123456 7").tolist()
    tracemalloc.start()
    for i in range(0, 600_000, 1000):
        encoder.encode(" ".join(map(str, range(i, i + 1000))))
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 70 << 20
    assert encoder.encode("123456 7").tolist() == first == [0, 2, 3, 4, 5, 6, 7, 0, 8]


def test_ids_equal_those_of_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    library, vocabulary = SentencePieceProcessor(model_file=default_vocabulary()), load_vocabulary(default_vocabulary())
    rng = random.Random(4)
    texts = ["", " ", "  a  b ", "\n\n\tx", "日本語 🎉🎉 text", "é" * 500, *(
        "".join(rng.choices("abcdeinorst   \nÉß'.", k=300)) for _ in range(60)), None]
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, n_tokens string")
    for r in decode_documents(encode_documents(documents, vocabulary), vocabulary).collect():
        assert r["token_ids"] == library.encode(r["text"] or "") and r["n_tokens"] == len(r["token_ids"])
        assert r["decoded"] == (r["text"] or "")
    assert encode_documents(documents.limit(0), vocabulary).count() == 0


def test_unigram_path_has_the_best_score():
    pieces = [SPACE, "a", "b", "ab", "ba", "aab", "bb", "<unk>"]
    scores = [-2.0, -3.1, -3.0, -4.0, -4.6, -6.2, -5.9, 0.0]
    encoder = Encoder(Vocabulary(pieces, scores, frozenset([7]), [], 7, False))

    def best(text):
        ways = [(0.0, [])] if not text else []
        for i, piece in enumerate(pieces[:7]):
            if text.startswith(piece):
                score, ids = best(text[len(piece):])
                ways.append((score + scores[i], [i, *ids]))
        return max(ways, default=(-1e9, []))

    rng = random.Random(5)
    for _ in range(60):
        text = "".join(rng.choices("ab", k=9))
        assert sum(scores[i] for i in encoder.encode(text)) == pytest.approx(best(SPACE + text)[0])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 16))
    vectors[40:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0]), (None, [1.0] * 16), (9005, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    out = nearest_vectors(spark, frame, F.col("vec_id") % 20 == 0, block_rows=400).toPandas()
    hits = 0
    for query, found in out.groupby("query_id"):
        found = found.sort_values("rank")
        distance = np.sqrt(((vectors - vectors[query])**2).sum(1))
        distance[query] = np.inf
        nearest = np.lexsort((np.arange(len(vectors)), distance))[:10]
        hits += len(set(nearest) & set(found["vec_id"]))
        assert found["rank"].tolist() == list(range(1, 11)) and np.allclose(found["score"], distance[found["vec_id"]])
        if 40 <= query < 90:
            assert found["vec_id"].tolist() == nearest.tolist()
    assert out["query_id"].nunique() == 75 and hits >= 0.9 * 750
    assert nearest_vectors(spark, frame.limit(0), F.lit(True)).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table, grown = lookup_table(names, 10_007), lookup_table([*names, "s10"], 10_007)
    assert np.ptp(np.bincount(table)) <= 1
    assert np.mean([a != b for a, b in zip(table, grown)]) < 0.2
    rows = spark.createDataFrame([(i % 500, i, "x") for i in range(1000)] + [(None, i, "x") for i in range(300)], "key long, i long, shard string")
    out = place_on_shards(spark, rows, "key", names, [F.col("i")]).toPandas()
    assert len(out) == 1300 and (out[out["key"].notna()].groupby("key")["shard"].nunique() == 1).all()
    assert out[out["key"].isna()]["shard"].nunique() == 10


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    out = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert out == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_an_encoder_goes_with_its_vocabulary():
    vocabulary = Vocabulary([SPACE, "a", "<unk>"], [-1.0] * 3, frozenset([2]), [], 2, False)
    encoder = weakref.ref(vocabulary.encoder)
    assert vocabulary.encoder is encoder()
    del vocabulary
    gc.collect()
    assert encoder() is None


def test_blocks_hold_every_text_of_a_column():
    texts = [None if i % 7 == 0 else f"text {i} é" for i in range(3100)]
    column = pa.array(["left out", *texts]).slice(1)
    found = {}
    for first, data, bounds in flat.text_blocks(column, 5000):
        found |= {first + i: data[a:b].tobytes().decode() for i, (a, b) in enumerate(zip(bounds, bounds[1:]))}
    assert found == {i: t or "" for i, t in enumerate(texts)}
