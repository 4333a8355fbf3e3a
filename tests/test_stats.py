"""Correlations, tests and PCA against reference SQL and invariants."""

import math

import numpy as np
import pytest
from borrowscope.plans import stats as P
from tests.compare import assert_frames_match


def test_pearson(spark, sf_dir, duck):
    assert_frames_match(P.pearson_matrix(spark, sf_dir), duck.sql(P.PEARSON_MATRIX_SQL).df(), ["col_a", "col_b"])


def test_spearman(spark, sf_dir, duck):
    assert_frames_match(P.spearman_matrix(spark, sf_dir), duck.sql(P.SPEARMAN_MATRIX_SQL).df(), ["col_a", "col_b"])


def test_anova(spark, sf_dir, duck):
    got = P.anova_by_occupation(spark, sf_dir)
    assert_frames_match(got.drop("p_value"), duck.sql(P.ANOVA_STATISTIC_SQL).df(), ["feature"], rtol=1e-6)
    for r in got.collect():
        assert 0 <= r.p_value <= 1


def test_pca_invariants(spark, sf_dir):
    ev = P.pca_explained_variance(spark, sf_dir).orderBy("component").collect()
    assert len(ev) == 9 and ev[-1].cumulative == pytest.approx(1.0)
    assert all(ev[i].ratio >= ev[i + 1].ratio - 1e-12 for i in range(8))
    coords = P.pca_coordinates(spark, sf_dir).toPandas()
    cov = np.cov(coords[["pc1", "pc2", "pc3"]].to_numpy().T)
    assert abs(cov[0, 1]) < 1e-6 * cov[0, 0] and abs(cov[0, 2]) < 1e-6 * cov[0, 0]
    load = P.pca_loadings(spark, sf_dir).toPandas()
    assert np.sum(load.pc1 ** 2) == pytest.approx(1.0)
    assert load.loc[load.pc1.abs().idxmax(), "pc1"] > 0
