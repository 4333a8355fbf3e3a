"""Cleaning, parsing, eligibility and ingest against reference SQL."""

import pytest


def test_value_rule_on_missing_column_is_skipped(spark):
    from borrowscope.operators.clean import apply_value_rules
    df = spark.createDataFrame([("B1", 20)], "borrower_id string, age int")
    with pytest.warns(UserWarning):
        out = apply_value_rules(df, {"loan_amount": {"min": 0}, "age": {"min": 18}})
    assert out.count() == 1
