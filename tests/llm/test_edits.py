import random

import pytest

from borrowscope.llm.edits import Counter, TokenTree, apply_edit, count_tokens, default_ranks, load_ranks, recount_edited


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(default_ranks())


def test_edits_give_the_counts_of_a_new_encoding(ranks):
    counter, rng = Counter(ranks), random.Random(5)
    parts = ["a", " the", "  ", " ", "\n", "\n\n", "42", "'ll", "'", "Word", "é", "日本", "!?", "🎉", "\t", "x" * 70]
    made_up = lambda n: "".join(rng.choices(parts, k=n))
    for _ in range(150):
        text = made_up(rng.choice([0, 1, 5, 60, 400, 1500]))
        tree = TokenTree(*counter.leaves(text))
        for _ in range(6):
            start = rng.randint(0, len(text) + 2)
            removed, inserted = rng.choice([0, 1, 3, 40, 900]), made_up(rng.choice([0, 1, 2, 200]))
            expected = text[:start] + inserted + text[start + removed:]
            text, _ = apply_edit(tree, counter, text, start, removed, inserted)
            assert text == expected
            assert tree.tokens[1] == sum(counter.leaves(text)[1])
            assert tree.chars[1] == len(text)


def test_a_small_edit_encodes_a_small_part(ranks):
    counter = Counter(ranks)
    text = "some words in a row, " * 5000
    tree = TokenTree(*counter.leaves(text))
    _, encoded = apply_edit(tree, counter, text, 50_000, 3, "new")
    assert encoded < 1500


def test_odd_rows(spark, ranks):
    rows = [(1, None, None), (2, "", [(5, 5, "new text")]), (3, "kept as it is", [None, (0, 0, None)]), (None, "a b", [(1, 99, None)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start int, removed int, inserted string>>")
    out = {r["doc_id"]: r for r in recount_edited(count_tokens(documents, ranks), ranks).collect()}
    assert (out[1]["text"], out[1]["n_tokens"]) == (None, 0)
    assert (out[2]["text"], out[2]["n_tokens"]) == ("new text", 2)
    assert (out[3]["text"], out[3]["n_tokens"]) == ("kept as it is", 4)
    assert (out[None]["text"], out[None]["n_tokens"]) == ("a", 1)
    assert recount_edited(count_tokens(documents.limit(0), ranks), ranks).count() == 0
