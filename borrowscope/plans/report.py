"""The exploratory analysis as one job, and a 2-D map of borrower model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.operators import profile as Pr
from borrowscope.operators import stats as S
from borrowscope.session import materialise, scratch_path
from borrowscope.sources.tables import read_table


def exploratory_report(spark, base_dir, output_path: str | None = None) -> DataFrame:
    """Write every profile, outlier, correlation, test and PCA table from one read of the log.

    The log is read once and kept as a file copy under the checkpoint root;
    every table is computed from that copy and written to ``output_path``.
    Returns one row per written table with its row count and location.
    """
    out = output_path or scratch_path(spark, "exploratory-report")
    tx = materialise(spark, read_table(spark, base_dir, "mobile_tx"), "report-log")
    borrowers = read_table(spark, base_dir, "borrowers")
    profile = materialise(spark, Pr.borrower_profile(tx, borrowers), "report-profile")
    z = S.standardise_population(profile, S.PCA_FEATURES, ["borrower_id", "label_max"])
    contingency = Pr.contingency_table(tx, borrowers)
    tables = {
        "dataset_summary": Pr.dataset_summary(tx), "column_info": Pr.column_info(tx),
        "missing_values": Pr.missing_values(tx), "describe_columns": Pr.describe_columns(tx),
        "numeric_summary": Pr.numeric_summary(tx), "shape_statistics": Pr.shape_statistics(tx),
        "iqr_outlier_counts": Pr.iqr_outlier_counts(tx), "zscore_outlier_counts": Pr.zscore_outlier_counts(tx),
        "value_counts": Pr.value_counts(tx, borrowers), "calendar_month_volume": Pr.calendar_month_volume(tx),
        "borrower_profile": profile, "class_balance": Pr.class_balance(tx),
        "contingency_table": contingency, "histogram_bins": Pr.histogram_bins(tx),
        "box_plot_stats": Pr.box_plot_stats(tx), "pearson_matrix": S.pearson_matrix(tx),
        "spearman_matrix": S.spearman_matrix(tx), "chi_square_tests": S.chi_square_tests(contingency),
        "welch_t_tests": S.welch_t_tests(tx), "anova_by_occupation": S.anova_by_occupation(tx, borrowers),
        "point_biserial": S.point_biserial(profile), "top_correlations": S.top_correlations(profile),
        "pca_explained_variance": S.pca_explained_variance(z), "pca_loadings": S.pca_loadings(z),
        "pca_coordinates": S.pca_coordinates(z),
    }
    rows = []
    for name, df in tables.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table_name string, rows bigint, path string")


def embedding_pca(spark, base_dir) -> DataFrame:
    """Borrowers placed on the first two principal components of their standardised model inputs."""
    from borrowscope.operators.models import ALL_COLUMNS
    from borrowscope.plans.datasets import training_matrix
    matrix = materialise(spark, training_matrix(spark, base_dir), "training-matrix")
    z = S.standardise_population(matrix, ALL_COLUMNS, ["borrower_id", "label"])
    _, loadings = S.fit_pca(z, ALL_COLUMNS, 2)
    coords = S.project(z, ALL_COLUMNS, loadings, ["borrower_id", "label"], ["pc1", "pc2"])
    return coords.select("borrower_id", "pc1", "pc2", F.col("label").cast("int").alias("label"))
