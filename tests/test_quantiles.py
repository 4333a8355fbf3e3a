"""Exact quantiles and running counts on rows made up for the tests."""

import numpy as np

from borrowscope.functions.prefix import exact_quantiles, running_counts

PROBS = {"least": 0.0, "q1": 0.25, "median": 0.5, "far": 0.9999, "most": 1.0}


def test_quantiles_of_groups_of_all_sizes(spark):
    rng = np.random.default_rng(0)
    groups = {n: rng.normal(size=n) if n % 2 else rng.integers(0, 9, n).astype(float) for n in (1, 2, 3, 4, 7, 10, 4999, 30001)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [(4, None), (5, None)]
    got = {r.k: r for r in exact_quantiles(spark.createDataFrame(rows, "k int, v double"), ["k"], "v", PROBS).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        assert got[k].n == k
        np.testing.assert_allclose([got[k][p] for p in PROBS], np.quantile(values, list(PROBS.values())), rtol=1e-9, atol=1e-12)


def test_quantiles_read_their_rows_twice_at_most(spark, tmp_path):
    spark.range(100).selectExpr("id % 3 as k", "cast(id as double) as v").write.parquet(f"{tmp_path}/rows")
    found = exact_quantiles(spark.read.parquet(f"{tmp_path}/rows"), ["k"], "v", PROBS)
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2


def test_running_counts_with_any_number_of_buckets(spark):
    levels = spark.createDataFrame([(float(v), v % 4 + 1) for v in range(50)], "v double, w int")
    expected = np.cumsum([v % 4 + 1 for v in range(50)]).tolist()
    for buckets in (2, 3, 8, 64):
        got = running_counts(levels, [], "v", "w", buckets=buckets).orderBy("v").collect()
        assert [r.through for r in got] == expected
