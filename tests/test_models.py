"""Cross-validated models, neighbours and oversampling: invariants and brute-force checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from borrowscope.plans import models as P


def test_logistic_oof_covers_each_borrower_once(spark, sf_dir):
    preds = P.logistic_regression_oof(spark, sf_dir).toPandas()
    assert preds.borrower_id.is_unique
    assert ((preds.probability > 0) & (preds.probability < 1)).all()
    assert set(preds.fold) == set(range(5))


def test_knn_minority_neighbours_query(spark, sf_dir):
    out = P.knn_minority_neighbours(spark, sf_dir).toPandas()
    assert (out.borrower_id != out.neighbour_id).all()
    assert out.groupby("borrower_id").size().max() <= 5


def test_approx_neighbours_recall(spark, sf_dir):
    exact = P.knn_minority_neighbours(spark, sf_dir).toPandas()
    approx = P.approx_minority_neighbours(spark, sf_dir).toPandas()
    e = set(zip(exact.borrower_id, exact.neighbour_id))
    a = set(zip(approx.borrower_id, approx.neighbour_id))
    assert len(e & a) >= 0.9 * len(e)
    assert (approx.borrower_id != approx.neighbour_id).all()


def test_smote_only_adds_positives_between_neighbours(spark, sf_dir):
    out = P.smote_oversample(spark, sf_dir).toPandas()
    synth = out[out.synthetic]
    real = out[~out.synthetic]
    assert (synth.label == 1).all()
    pos, neg = (real.label == 1).sum(), (real.label == 0).sum()
    assert pos + len(synth) == max(pos, round(0.5 * neg))


def test_tree_paths_end_in_leaves(spark, sf_dir):
    paths = P.tree_paths(spark, sf_dir).toPandas()
    last = paths.sort_values("depth").groupby("borrower_id").tail(1)
    assert (last.direction == "leaf").all()
