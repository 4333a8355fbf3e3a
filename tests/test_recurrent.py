"""Hybrid GRU + static network: analytic gradients, distributed sums and out-of-fold scoring."""

import numpy as np
import pandas as pd
from borrowscope.operators.datasets import STATIC_FEATURES


def test_hybrid_oof_query_covers_each_borrower_once(spark, tiny_dir):
    from borrowscope.plans import models as P
    preds = P.hybrid_sequence_model_oof(spark, tiny_dir).toPandas()
    assert preds.borrower_id.is_unique
    assert ((preds.probability > 0) & (preds.probability < 1)).all()
    assert preds.groupby("fold").size().min() >= 1


def test_held_out_attributions(spark, tiny_dir, tmp_path):
    from borrowscope.plans import models as P
    rows = P.held_out_attributions(spark, tiny_dir, str(tmp_path)).toPandas()
    assert (rows.groupby("borrower_id").size() == 64).all() and not rows.duplicated(["borrower_id", "stream", "step", "feature"]).any()
    per = rows.groupby("borrower_id").agg({"attribution": "sum", "probability": ["min", "max"], "baseline_probability": "first", "convergence_delta": "first", "fold": "first"})
    per.columns = ["total", "low", "high", "baseline", "delta", "fold"]
    assert (per.low == per.high).all() and np.allclose(per.total - (per.high - per.baseline), per.delta)
    # Fifty steps miss little of a smooth network's change.
    assert per.delta.abs().median() < 0.01
    assert (per.groupby("fold").baseline.nunique() == 1).all()
    reports = {n: spark.read.parquet(f"{tmp_path}/{n}").toPandas() for n in ("reliability", "importance", "by_month", "drivers")}
    assert reports["reliability"].computed[0] == len(per) and len(reports["importance"]) == 9
    assert set(reports["by_month"].step) == set(range(12)) and reports["drivers"].groupby("borrower_id").size().max() == 5
