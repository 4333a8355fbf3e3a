"""Correlation, hypothesis-test and principal-component jobs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.operators import profile as Pr
from borrowscope.operators import stats as S
from borrowscope.sources.tables import read_table


def _tx(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "mobile_tx")


def _profile(spark, base_dir) -> DataFrame:
    return Pr.borrower_profile(_tx(spark, base_dir), read_table(spark, base_dir, "borrowers"))


def pearson_matrix(spark, base_dir) -> DataFrame:
    """Pearson r of every ordered pair of numeric log columns."""
    return S.pearson_matrix(_tx(spark, base_dir))


def spearman_matrix(spark, base_dir) -> DataFrame:
    """Spearman rho of every ordered pair of numeric log columns."""
    return S.spearman_matrix(_tx(spark, base_dir))


def chi_square_tests(spark, base_dir) -> DataFrame:
    """Chi-square independence of six categoricals and the default flag."""
    counts = Pr.contingency_table(_tx(spark, base_dir), read_table(spark, base_dir, "borrowers"))
    return S.chi_square_tests(counts)


def welch_t_tests(spark, base_dir) -> DataFrame:
    """Welch t-tests of money and health columns between flagged and unflagged rows."""
    return S.welch_t_tests(_tx(spark, base_dir))


def anova_by_occupation(spark, base_dir) -> DataFrame:
    """One-way ANOVA of income, loan amount and health across occupations."""
    return S.anova_by_occupation(_tx(spark, base_dir), read_table(spark, base_dir, "borrowers"))


def point_biserial(spark, base_dir) -> DataFrame:
    """Correlation of borrower features with the borrower label."""
    return S.point_biserial(_profile(spark, base_dir))


def top_correlations(spark, base_dir) -> DataFrame:
    """Fifteen strongest pairwise correlations of borrower features."""
    return S.top_correlations(_profile(spark, base_dir))


def _standardised(spark, base_dir) -> DataFrame:
    return S.standardise_population(_profile(spark, base_dir), S.PCA_FEATURES, ["borrower_id", "label_max"])


def pca_explained_variance(spark, base_dir) -> DataFrame:
    """Explained and cumulative variance ratio per component."""
    return S.pca_explained_variance(_standardised(spark, base_dir))


def pca_coordinates(spark, base_dir) -> DataFrame:
    """Borrower coordinates on the first three components."""
    return S.pca_coordinates(_standardised(spark, base_dir))


def pca_loadings(spark, base_dir) -> DataFrame:
    """Feature loadings on the first three components, ranked by |pc1|."""
    return S.pca_loadings(_standardised(spark, base_dir))


# Reference SQL (DuckDB).
def _pairs(cols):
    return [(a, a) for a in cols] + list(combinations(cols, 2))


_LOG = S.LOG_NUMERIC

PEARSON_MATRIX_SQL = "WITH h AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM mobile_tx" for a, b in _pairs(_LOG)) + """)
SELECT * FROM h UNION ALL SELECT col_b, col_a, n, r FROM h WHERE col_a <> col_b
"""

SPEARMAN_MATRIX_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({a} AS DOUBLE) AS va, CAST({b} AS DOUBLE) AS vb FROM mobile_tx "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a, b in _pairs(_LOG)) + """),
k AS (SELECT col_a, col_b,
  rank() OVER (PARTITION BY col_a, col_b ORDER BY va) + (count(*) OVER (PARTITION BY col_a, col_b, va) - 1) / 2.0 AS ra,
  rank() OVER (PARTITION BY col_a, col_b ORDER BY vb) + (count(*) OVER (PARTITION BY col_a, col_b, vb) - 1) / 2.0 AS rb FROM l),
h AS (SELECT col_a, col_b, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho FROM k GROUP BY ALL)
SELECT * FROM h UNION ALL SELECT col_b, col_a, n, rho FROM h WHERE col_a <> col_b
"""

WELCH_T_TESTS_SQL = """
WITH l AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, default_label, CAST({c} AS DOUBLE) AS v FROM mobile_tx WHERE {c} IS NOT NULL"
    for c in _LOG[:4]) + """),
g AS (SELECT column_name,
  count(*) FILTER (WHERE default_label = 0) AS n0, avg(v) FILTER (WHERE default_label = 0) AS m0, var_samp(v) FILTER (WHERE default_label = 0) AS v0,
  count(*) FILTER (WHERE default_label = 1) AS n1, avg(v) FILTER (WHERE default_label = 1) AS m1, var_samp(v) FILTER (WHERE default_label = 1) AS v1
  FROM l GROUP BY ALL)
SELECT column_name, m0 AS mean_0, m1 AS mean_1,
  CASE WHEN n0 >= 2 AND n1 >= 2 THEN (m0 - m1) / sqrt(v0 / n0 + v1 / n1) END AS t_stat,
  CASE WHEN n0 >= 2 AND n1 >= 2 THEN power(v0 / n0 + v1 / n1, 2) / (power(v0 / n0, 2) / (n0 - 1) + power(v1 / n1, 2) / (n1 - 1)) END AS dof
FROM g
"""

CHI_SQUARE_STATISTIC_SQL = """
WITH j AS (SELECT t.default_label AS label, t.network, t.channel, b.occupation, b.gender, b.education, b.marital_status
           FROM mobile_tx t LEFT JOIN borrowers b ON t.borrower_id = b.borrower_id),
l AS (SELECT 'occupation' AS feature, occupation AS category, label FROM j UNION ALL SELECT 'gender', gender, label FROM j
  UNION ALL SELECT 'education', education, label FROM j UNION ALL SELECT 'marital_status', marital_status, label FROM j
  UNION ALL SELECT 'network', network, label FROM j UNION ALL SELECT 'channel', channel, label FROM j),
c AS (SELECT feature, category, label, count(*) AS o FROM l WHERE category IS NOT NULL GROUP BY ALL),
cats AS (SELECT DISTINCT feature, category FROM c), labs AS (SELECT DISTINCT feature, label FROM c),
grid AS (SELECT cats.feature, category, label FROM cats JOIN labs USING (feature)),
rt AS (SELECT feature, category, sum(o) AS rt FROM c GROUP BY ALL), ct AS (SELECT feature, label, sum(o) AS ct FROM c GROUP BY ALL),
nt AS (SELECT feature, sum(o) AS n FROM c GROUP BY ALL),
shape AS (SELECT feature, (count(DISTINCT category) - 1) * (count(DISTINCT label) - 1) AS dof FROM grid GROUP BY ALL),
e AS (SELECT grid.feature, coalesce(c.o, 0) AS o, rt * ct / n AS e, dof FROM grid
      JOIN rt USING (feature, category) JOIN ct USING (feature, label) JOIN nt USING (feature) JOIN shape USING (feature)
      LEFT JOIN c USING (feature, category, label))
SELECT feature, CASE WHEN any_value(dof) > 0 THEN sum(power(abs(o - e) - CASE WHEN dof = 1 THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) END AS chi2,
  CAST(any_value(dof) AS BIGINT) AS dof FROM e GROUP BY feature
"""

ANOVA_STATISTIC_SQL = """
WITH j AS (SELECT b.occupation, b.monthly_income, b.loan_amount, t.financial_health
           FROM mobile_tx t JOIN borrowers b ON t.borrower_id = b.borrower_id WHERE b.occupation IS NOT NULL),
l AS (SELECT 'monthly_income' AS feature, occupation, monthly_income AS x FROM j UNION ALL
      SELECT 'loan_amount', occupation, loan_amount FROM j UNION ALL SELECT 'financial_health', occupation, financial_health FROM j),
g AS (SELECT feature, occupation, count(x) AS n, avg(x) AS m, var_samp(x) AS v FROM l WHERE x IS NOT NULL GROUP BY ALL),
gm AS (SELECT feature, count(*) AS k, sum(n) AS nn, sum(n * m) / sum(n) AS gm FROM g GROUP BY ALL)
SELECT g.feature, CAST(any_value(k) AS BIGINT) AS groups,
  (sum(n * power(m - gm, 2)) / (any_value(k) - 1)) / (sum(coalesce((n - 1) * v, 0)) / (any_value(nn) - any_value(k))) AS f_stat
FROM g JOIN gm USING (feature) GROUP BY g.feature
"""
