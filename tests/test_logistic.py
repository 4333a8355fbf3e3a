"""Models fitted together equal those fitted one by one."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from borrowscope.operators import logistic as L


@pytest.mark.parametrize("c, l1_ratio", [(1.0, 0.0), (0.05, 1.0)])
def test_weights_match_a_single_fit(spark, c, l1_ratio):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 4)) * [1, 10, 0.1, 5] + 3
    y = (x[:, 0] + x[:, 1] / 10 + rng.standard_normal(600) > 5).astype(int)
    fold = np.arange(600) % 3
    features = list("abcd")
    rows = spark.createDataFrame([(int(f), int(t), "", *map(float, v)) for f, t, v in zip(fold, y, x)],
                                 "fold int, label int, sample string, a double, b double, c double, d double")
    means, deviations = L.fold_scales(rows, features, 3)
    beta = L.fit_folds(rows, features, [L.Setting("one", c, l1_ratio), L.Setting("other", 10.0)], 3, means, deviations)
    train = fold != 1
    z = (x[train] - x[train].mean(0)) / x[train].std(0)
    w = train.sum() / (2 * np.bincount(y[train]))
    data = spark.createDataFrame([(Vectors.dense(v), int(t), float(w[t])) for v, t in zip(z, y[train])], ["features", "label", "w"])
    model = LogisticRegression(weightCol="w", regParam=1 / (c * train.sum()), elasticNetParam=l1_ratio, standardization=False, tol=1e-10, maxIter=500).fit(data)
    assert np.allclose(beta[1, 0], [*model.coefficients, model.intercept], atol=2e-3)
