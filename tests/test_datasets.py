"""Dataset construction against reference SQL and split invariants."""

import pytest
from pyspark.sql import functions as F

from borrowscope.plans import datasets as P
from tests.compare import assert_frames_match

CASES = [
    (P.temporal_sequences, P.TEMPORAL_SEQUENCES_SQL, ["borrower_id", "step"]),
    (P.recent_sequences, P.RECENT_SEQUENCES_SQL, ["borrower_id", "step"]),
    (P.zscore_fit, P.ZSCORE_FIT_SQL, ["column_name"]),
    (P.one_hot_encode, P.ONE_HOT_ENCODE_SQL, ["borrower_id", "column_name", "category"]),
    (P.reference_scaled_vector, P.REFERENCE_SCALED_VECTOR_SQL, ["borrower_id"]),
    (P.class_weights, P.CLASS_WEIGHTS_SQL, ["k"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_frames_match(job(spark, sf_dir), duck.sql(sql).df(), key)


def test_kfold_balanced_and_deterministic(spark, sf_dir):
    a = P.stratified_kfold(spark, sf_dir).toPandas()
    assert a.borrower_id.is_unique
    for _, g in a.groupby("label"):
        sizes = g.fold.value_counts()
        assert sizes.max() - sizes.min() <= 1 and set(g.fold) <= set(range(5))
    b = P.stratified_kfold(spark, sf_dir).toPandas()
    assert a.sort_values("borrower_id").fold.tolist() == b.sort_values("borrower_id").fold.tolist()


def test_kfold_independent_of_input_order(spark, sf_dir):
    from borrowscope.operators import datasets as D
    lab = P._labelled(spark, sf_dir)
    a = {r.borrower_id: r.fold for r in D.stratified_kfold(lab).collect()}
    b = {r.borrower_id: r.fold for r in D.stratified_kfold(lab.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b


def test_split_sizes(spark, sf_dir):
    s = P.split_train_val_test(spark, sf_dir).toPandas()
    for _, g in s.groupby("label"):
        n = len(g)
        c = g.split.value_counts()
        assert abs(c.get("train", 0) - round(0.7 * n)) <= 1
        assert abs(c.get("validation", 0) - 0.15 * n) <= 1 and abs(c.get("test", 0) - 0.15 * n) <= 1


def test_early_stop_slice(spark, sf_dir):
    e = P.early_stop_slice(spark, sf_dir).toPandas()
    for (_, _), g in e.groupby(["k", "label"]):
        assert abs((g.role == "early_stop").sum() - 0.15 * len(g)) <= 1


def test_explanation_sample(spark, sf_dir, duck):
    s = P.explanation_sample(spark, sf_dir).toPandas()
    pos, neg = duck.sql("SELECT count(DISTINCT borrower_id) FILTER (WHERE label = 1), count(DISTINCT borrower_id) FILTER (WHERE label = 0) FROM fold_predictions").fetchall()[0]
    assert s.borrower_id.is_unique
    assert (s.label == 1).sum() == pos and (s.label == 0).sum() == min(200, neg)


def test_training_matrix_and_manifest(spark, sf_dir):
    m = P.training_matrix(spark, sf_dir)
    assert len(m.columns) == 2 + 4 + 60
    man = P.feature_manifest(spark, sf_dir).orderBy("kind", "position").collect()
    assert [r.name for r in man if r.kind == "static"] == ["average_inflow", "average_outflow", "average_balance", "loan_amount"]
    assert [r.position for r in man if r.kind == "temporal"] == list(range(5))
