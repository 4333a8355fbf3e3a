"""Explanations and assessments against reference SQL."""

import pytest

from borrowscope.operators import explain as X


def test_explanation_documents(spark, tmp_path):
    """Scores and attributions here are made up for the test."""
    attr = spark.createDataFrame(
        [("b1", "m", 1, "temporal", 0, "inflow", 1.0, 0.5, 0.1), ("b1", "m", 1, "static", None, "age", 2.0, -0.2, 0.1),
         ("b2", "m", 0, "static", None, "age", 2.0, 0.2, 1.0), ("b3", "m", 0, "static", None, "age", 2.0, 0.2, -0.5)],
        "borrower_id string, model string, label int, stream string, step int, feature string, value double, attribution double, convergence_delta double")
    scores = spark.createDataFrame([("b1", "m", "baseline", 0.2345), ("b1", "m", "other", 0.9), ("b3", "other", "baseline", 0.7)],
                                   "borrower_id string, model string, config string, probability double")
    rows = {r["borrower_id"]: r for r in X.explanation_documents(attr, scores).collect()}
    assert set(rows) == {"b1", "b3"}
    assert rows["b1"]["loan_officer_summary"] == (
        "The borrower has a low predicted default risk (23.5%). Main model drivers: month_1_inflow increased the predicted default risk for this "
        "borrower.; age reduced the predicted default risk for this borrower..")
    assert [d["feature"] for d in rows["b1"]["main_drivers"]] == ["month_1_inflow", "age"]
    assert rows["b3"]["risk_band"] is None and rows["b3"]["loan_officer_summary"] is None and len(rows["b3"]["main_drivers"]) == 1
