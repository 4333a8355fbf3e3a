"""Exploratory profile jobs against reference SQL."""

import pytest

from borrowscope.plans import profile as P
from tests.compare import assert_frames_match

CASES = [
    (P.dataset_summary, P.DATASET_SUMMARY_SQL, None),
    (P.missing_values, P.MISSING_VALUES_SQL, ["column_name"]),
    (P.numeric_summary, P.NUMERIC_SUMMARY_SQL, ["column_name"]),
    (P.shape_statistics, P.SHAPE_STATISTICS_SQL, ["column_name"]),
    (P.iqr_outlier_counts, P.IQR_OUTLIER_COUNTS_SQL, ["column_name"]),
    (P.zscore_outlier_counts, P.ZSCORE_OUTLIER_COUNTS_SQL, ["column_name"]),
    (P.value_counts, P.VALUE_COUNTS_SQL, ["column_name", "value"]),
    (P.calendar_month_volume, P.CALENDAR_MONTH_VOLUME_SQL, ["month_number"]),
    (P.borrower_profile, P.BORROWER_PROFILE_SQL, ["borrower_id"]),
    (P.class_balance, P.CLASS_BALANCE_SQL, ["label"]),
    (P.label_audit, P.LABEL_AUDIT_SQL, None),
    (P.contingency_table, P.CONTINGENCY_TABLE_SQL, ["feature", "category", "label"]),
    (P.histogram_bins, P.HISTOGRAM_BINS_SQL, ["column_name", "bin"]),
    (P.box_plot_stats, P.BOX_PLOT_STATS_SQL, ["column_name"]),
    (P.describe_columns, P.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    (P.column_info, P.COLUMN_INFO_SQL, ["position"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_frames_match(job(spark, sf_dir), duck.sql(sql).df(), key)


def test_approx_monthly_borrowers_within_five_percent(spark, sf_dir, duck):
    got = {r.month: r for r in P.approx_monthly_borrowers(spark, sf_dir).collect()}
    exact = duck.sql("""SELECT CAST(date_trunc('month', timestamp) AS DATE) AS m, count(*) AS n,
        count(DISTINCT borrower_id) AS b, count(DISTINCT transaction_id) AS t FROM mobile_tx
        WHERE timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for m, n, b, t in exact:
        r = got[m]
        assert r.transactions == n
        assert abs(r.active_borrowers - b) <= 0.05 * b and r.active_borrowers <= n
        assert abs(r.distinct_transactions - t) <= 0.05 * t and r.distinct_transactions <= n


def test_approx_amount_quantiles_rank_error(spark, sf_dir, duck):
    import math
    rows = P.approx_amount_quantiles(spark, sf_dir).collect()
    for r in rows:
        ch = "channel IS NULL" if r.channel is None else f"channel = '{r.channel}'"
        vals = sorted(v for (v,) in duck.sql(f"""SELECT amount FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS k
            FROM mobile_tx WHERE amount IS NOT NULL) WHERE k = 1 AND network = '{r.network}' AND {ch}""").fetchall())
        n = len(vals)
        assert r.n == n
        qs = [r.q01, r.q25, r.q50, r.q75, r.q99]
        assert qs == sorted(qs)
        for p, q in zip([0.01, 0.25, 0.5, 0.75, 0.99], qs):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
