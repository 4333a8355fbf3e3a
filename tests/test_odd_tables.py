"""Jobs over the small tables that carry NULLs, repeated rows and repeated keys.

Each job must run over such input and keep its keys unique and its shapes
fixed; exact values are checked elsewhere against reference SQL.
"""

import os

import pandas as pd
import pytest

from borrowscope.operators import transactions as T
from borrowscope.plans import datasets as Pd
from borrowscope.plans import evaluation as Pe
from borrowscope.plans import profile as Pp
from borrowscope.plans import stats as Ps
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def test_temporal_sequences_have_twelve_steps(spark, odd_dir):
    df = Pd.temporal_sequences(spark, odd_dir).toPandas()
    assert not df.duplicated(["borrower_id", "step"]).any()
    assert (df.groupby("borrower_id").step.count() == 12).all()


def test_correlation_matrices_are_square_and_symmetric(spark, odd_dir):
    for job, value in ((Ps.pearson_matrix, "r"), (Ps.spearman_matrix, "rho")):
        df = job(spark, odd_dir).toPandas()
        cols = sorted(set(df.col_a))
        assert len(df) == len(cols) ** 2
        m = df.set_index(["col_a", "col_b"])[value]
        for a in cols:
            for b in cols:
                x, y = m[(a, b)], m[(b, a)]
                assert (pd.isna(x) and pd.isna(y)) or abs(x - y) < 1e-12


def test_describe_columns_one_row_per_column(spark, odd_dir):
    df = Pp.describe_columns(spark, odd_dir).toPandas()
    assert df.column_name.is_unique


def test_pooled_metrics_one_row_per_model_config(spark, odd_dir):
    df = Pe.pooled_oof_metrics(spark, odd_dir).toPandas()
    assert not df.duplicated(["model", "config"]).any()
    ok = df.roc_auc.dropna()
    assert ((ok >= 0) & (ok <= 1)).all()
