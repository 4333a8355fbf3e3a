"""Model training jobs: cross-validated scores, coefficients, searches and studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borrowscope.operators import datasets as D
from borrowscope.operators import evaluation as E
from borrowscope.operators import explain as X
from borrowscope.operators import logistic as L
from borrowscope.operators import models as M
from borrowscope.operators.boosting import boost_folds, split_importances
from borrowscope.operators.neighbours import minority_neighbours, smote_for_fold
from borrowscope.plans import datasets as Pd
from borrowscope.session import materialise, scratch_path


def _matrix_and_folds(spark, base_dir):
    matrix = materialise(spark, Pd.training_matrix(spark, base_dir), "training-matrix")
    folds = D.stratified_kfold(matrix.select("borrower_id", "label"))
    return matrix, materialise(spark, folds, "folds")


def logistic_regression_oof(spark, base_dir, output_path: str | None = None) -> DataFrame:
    """Out-of-fold probabilities of the class-balanced L2 logistic regression (C = 1).

    Writes ``scores`` and per-fold ``coefficients`` under the output folder and returns the scores.
    """
    matrix, folds = _matrix_and_folds(spark, base_dir)
    preds, fitted = M.out_of_fold(matrix, folds, M.ALL_COLUMNS, M.Learner("logreg"))
    out = output_path or scratch_path(spark, "logistic-regression")
    M.coefficient_table(spark, fitted, M.ALL_COLUMNS).write.mode("overwrite").parquet(f"{out}/coefficients")
    preds.select("borrower_id", "fold", "label", "probability").write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def logistic_coefficients(spark, base_dir) -> DataFrame:
    """Per-fold standardised coefficients, their mean and rank by |mean|."""
    matrix, folds = _matrix_and_folds(spark, base_dir)
    _, fitted = M.out_of_fold(matrix, folds, M.ALL_COLUMNS, M.Learner("logreg"))
    return M.coefficient_table(spark, fitted, M.ALL_COLUMNS)


def _pooled(preds: DataFrame, model: str, config: str) -> DataFrame:
    return preds.withColumn("model", F.lit(model)).withColumn("config", F.lit(config))


def _training_rows(matrix: DataFrame, folds: DataFrame) -> DataFrame:
    return matrix.join(folds.select("borrower_id", "fold"), "borrower_id").select(
        "borrower_id", F.col("label").cast("int").alias("label"), F.col("fold").cast("int").alias("fold"), F.lit("").alias("sample"), *M.ALL_COLUMNS)


def logistic_grid_search(spark, base_dir, k: int = 5) -> DataFrame:
    """The 24 regularisation settings ranked by mean fold average precision; all models are fitted together."""
    rows = materialise(spark, _training_rows(*_matrix_and_folds(spark, base_dir)), "grid-rows")
    settings = [L.Setting(name, c, ratio) for name, c, ratio in M.LOGISTIC_GRID]
    scales = L.fold_scales(rows, M.ALL_COLUMNS, k)
    beta = L.fit_folds(rows, M.ALL_COLUMNS, settings, k, *scales)
    scores = materialise(spark, L.held_out_scores(rows, M.ALL_COLUMNS, settings, beta, *scales), "grid-scores")
    per_setting = E.fold_summary(scores.withColumn("model", F.lit("logreg"))).groupBy("config").agg(
        F.avg("average_precision").alias("mean_average_precision"), F.stddev_samp("average_precision").alias("std_average_precision"))
    grid = spark.createDataFrame([(s.name, s.c, s.l1_ratio) for s in settings], "setting string, C double, l1_ratio double")
    # One row per grid setting: a fixed, small table ranked globally.
    best = Window.orderBy(F.col("mean_average_precision").desc_nulls_last(), "setting")
    return (grid.join(per_setting, grid.setting == per_setting.config).drop("config").withColumn("rank", F.row_number().over(best)))


def _boosted_trees(spark, base_dir) -> tuple[DataFrame, DataFrame]:
    rows = materialise(spark, _training_rows(*_matrix_and_folds(spark, base_dir)), "boosting-rows")
    return boost_folds(spark, rows, M.ALL_COLUMNS)


def boosted_trees_oof(spark, base_dir) -> DataFrame:
    """Out-of-fold probabilities of 300 boosted trees of depth 4 with scaled positive weight."""
    return _boosted_trees(spark, base_dir)[0]


def boosted_tree_importances(spark, base_dir) -> DataFrame:
    """How much the splits on each feature reduced the loss of the boosted trees, by fold and on average."""
    return split_importances(_boosted_trees(spark, base_dir)[1], M.ALL_COLUMNS)


def random_forest_oof(spark, base_dir) -> DataFrame:
    """Out-of-fold probabilities of a class-balanced random forest of 300 trees."""
    matrix, folds = _matrix_and_folds(spark, base_dir)
    preds, _ = M.out_of_fold(matrix, folds, M.ALL_COLUMNS, M.Learner("rf", kind="rf"))
    return preds


def static_mlp_oof(spark, base_dir) -> DataFrame:
    """Out-of-fold probabilities of a feed-forward network on the standardised static vector."""
    matrix, folds = _matrix_and_folds(spark, base_dir)
    preds, _ = M.out_of_fold(matrix, folds, D.STATIC_FEATURES, M.Learner("mlp", kind="mlp", weighting="none"))
    return preds


def _trained_hybrid(spark, base_dir, config=None):
    from borrowscope.operators import recurrent as R
    config = config or R.TrainingConfig()
    matrix, folds = _matrix_and_folds(spark, base_dir)
    early_stop = D.early_stop_slice(folds, config.k)
    data = materialise(spark, R.prepare_input(matrix, folds, early_stop, config.k, config.log_inputs), "hybrid-input").persist()
    model = R.train_fold_models(data, config)
    data.unpersist()
    return data, model


def hybrid_sequence_model_oof(spark, base_dir) -> DataFrame:
    """Out-of-fold probabilities of the GRU sequence + static encoder network.

    Each fold model is trained data-parallel with early stopping on its
    stratified 15% slice and scores only the borrowers of its held-out fold.
    """
    from borrowscope.operators import recurrent as R
    data, model = _trained_hybrid(spark, base_dir)
    return R.score_held_out(data, model)


def branch_ablation_shares(spark, base_dir) -> DataFrame:
    """Share of the hybrid network's output owed to its sequence and static branches.

    Every borrower is scored out of fold three times: as is, with the
    sequence input replaced by its population mean, and with the static input
    replaced by its mean. A branch's impact is 1 - corr(full, ablated) and
    the shares are the impacts normalised to sum to one.
    """
    from borrowscope.operators import recurrent as R
    data, model = _trained_hybrid(spark, base_dir)
    return R.branch_shares(R.score_held_out(data, model, R.branch_means(data)))


def held_out_attributions(spark, base_dir, output_path: str | None = None) -> DataFrame:
    """Integrated gradients of the hybrid network for every borrower, by the fold model that held it out.

    Writes ``attributions`` and, from them, ``reliability`` (explained, reliable and discarded borrowers), ``importance``, ``by_month``
    and ``drivers`` (the top five of each reliable explanation) under the output folder.
    """
    from borrowscope.operators.network_attributions import held_out_attributions as explain
    data, model = _trained_hybrid(spark, base_dir)
    out = output_path or scratch_path(spark, "held-out-attributions")
    explain(data, model).write.mode("overwrite").parquet(f"{out}/attributions")
    rows = spark.read.parquet(f"{out}/attributions")
    named = rows.withColumn("model", F.lit("hybrid_lstm"))
    for name, report in (("reliability", X.attribution_reliability(named)), ("importance", X.feature_importance(named)),
                         ("by_month", X.attribution_by_month(named)), ("drivers", X.top_drivers(named.where("reliable")))):
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    return rows.drop("value")


def stream_ablation(spark, base_dir) -> DataFrame:
    """Pooled metrics of logistic models on static-only, temporal-only and both streams."""
    matrix, folds = _matrix_and_folds(spark, base_dir)
    out = None
    for name, cols in (("static_only", D.STATIC_FEATURES), ("temporal_only", M.TEMPORAL_COLUMNS),
                       ("both", M.ALL_COLUMNS)):
        preds, _ = M.out_of_fold(matrix, folds, cols, M.Learner("logreg"))
        part = _pooled(preds, "logreg", name)
        out = part if out is None else out.unionByName(part)
    return E.pooled_oof_metrics(out).withColumnRenamed("config", "streams")


# Class weights from none (0) to balanced (1), and synthetic positives up to a share of the negatives.
IMBALANCE_TREATMENTS = [("no_weight", 0.0, None), ("balanced", 1.0, None), ("weight_0.5", 0.5, None),
                        ("smote_0.3", 0.0, 0.3), ("smote_0.5", 0.0, 0.5), ("smote_0.3_weight_0.5", 0.5, 0.3)]


def imbalance_sweep(spark, base_dir, k: int = 5) -> DataFrame:
    """Pooled out-of-fold metrics of logistic regression under each imbalance treatment.

    Synthetic positives are made from each fold's training rows, with
    neighbours found on standardised features.
    """
    rows = materialise(spark, _training_rows(*_matrix_and_folds(spark, base_dir)), "sweep-rows")
    means, deviations = L.fold_scales(rows, M.ALL_COLUMNS, k)
    parts = rows
    for fold in range(k):
        scaled = [((F.col(c) - float(m)) / float(d)).alias(c) for c, m, d in zip(M.ALL_COLUMNS, means[fold], deviations[fold])]
        train = materialise(spark, rows.where(F.col("fold") != fold).select("borrower_id", "label", *scaled), "sweep-train")
        neighbours = minority_neighbours(train, M.ALL_COLUMNS)
        for ratio in sorted({r for _, _, r in IMBALANCE_TREATMENTS if r}):
            made = smote_for_fold(train, M.ALL_COLUMNS, ratio, seed=fold, neighbours=neighbours).where("borrower_id like 'synthetic-%'")
            back = [(F.col(c) * float(d) + float(m)).alias(c) for c, m, d in zip(M.ALL_COLUMNS, means[fold], deviations[fold])]
            parts = parts.unionByName(made.select("borrower_id", "label", F.lit(fold).alias("fold"), F.lit(f"smote_{ratio}").alias("sample"), *back))
    parts = materialise(spark, parts, "sweep-samples")
    settings = [L.Setting(name, strength=strength, sample=f"smote_{ratio}" if ratio else "none") for name, strength, ratio in IMBALANCE_TREATMENTS]
    beta = L.fit_folds(parts, M.ALL_COLUMNS, settings, k, means, deviations)
    scores = materialise(spark, L.held_out_scores(rows, M.ALL_COLUMNS, settings, beta, means, deviations), "sweep-scores")
    return E.pooled_oof_metrics(scores.withColumn("model", F.lit("logreg")))


def baseline_bakeoff(spark, base_dir) -> DataFrame:
    """Logistic regression and random forest on a stratified split, ranked by test ROC AUC."""
    matrix = materialise(spark, Pd.training_matrix(spark, base_dir), "training-matrix")
    split = D.split_train_val_test(matrix.select("borrower_id", "label"))
    data = matrix.join(split.select("borrower_id", "split"), "borrower_id")
    train = data.where(F.col("split") == "train").select("borrower_id", "label", *M.ALL_COLUMNS)
    test = data.where(F.col("split") == "test")
    out = None
    for learner in (M.Learner("logreg"), M.Learner("rf", kind="rf")):
        stats, model = M.fit_fold(train, M.ALL_COLUMNS, learner)
        scored = M.score(test, stats, model, M.ALL_COLUMNS, ["borrower_id", "label"])
        part = scored.withColumn("model", F.lit(learner.name)).withColumn("config", F.lit("split"))
        out = part if out is None else out.unionByName(part)
    summary = E.ranking_summary(out).select("model", "n", "pos", "roc_auc", "average_precision")
    at_half = E.threshold_metrics(out, 0.5).select("model", "accuracy", "precision", "recall", "f1")
    # Two rows, one per baseline model.
    ranked = summary.join(at_half, "model").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("roc_auc").desc(), "model")))
    return ranked


def tree_paths(spark, base_dir, max_depth: int = 4) -> DataFrame:
    """Decision path of every positive borrower through a class-balanced decision tree."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    from borrowscope.operators.trees import decision_paths, node_table
    matrix = materialise(spark, Pd.training_matrix(spark, base_dir), "training-matrix")
    data = VectorAssembler(inputCols=M.ALL_COLUMNS, outputCol="features").transform(M.balanced_weight(matrix))
    model = DecisionTreeClassifier(featuresCol="features", labelCol="label", weightCol="w", maxDepth=max_depth,
                                   seed=42).fit(data)
    nodes = materialise(spark, node_table(spark, model, M.ALL_COLUMNS), "tree-nodes")
    chosen = matrix.where(F.col("label") == 1)
    return decision_paths(chosen, nodes, M.ALL_COLUMNS, max_depth)


def _static_vectors(spark, base_dir, model: str = "hybrid_lstm") -> DataFrame:
    from borrowscope.sources.tables import read_table
    attr = read_table(spark, base_dir, "attributions").where(
        (F.col("model") == model) & (F.col("stream") == "static") & (F.col("label") == 1))
    per = attr.groupBy("borrower_id").agg(F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("fv"))
    return per.select(F.col("borrower_id").alias("id"), F.transform("fv", lambda s: s["value"]).alias("v"))


def knn_minority_neighbours(spark, base_dir) -> DataFrame:
    """Exact k nearest other positives of every positive borrower (static explanation inputs)."""
    from borrowscope.operators.neighbours import exact_knn
    vecs = materialise(spark, _static_vectors(spark, base_dir), "minority-vectors")
    p = vecs.count()
    k = max(1, min(5, p - 1))
    return exact_knn(vecs, k).withColumnRenamed("id", "borrower_id")


def approx_minority_neighbours(spark, base_dir) -> DataFrame:
    """Approximate nearest positives, for large minority classes."""
    from borrowscope.operators.neighbours import approx_knn
    vecs = materialise(spark, _static_vectors(spark, base_dir), "minority-vectors")
    p = vecs.count()
    k = max(1, min(5, p - 1))
    return approx_knn(vecs, k).withColumnRenamed("id", "borrower_id")


def smote_oversample(spark, base_dir, ratio: float = 0.5, fold: int = 0) -> DataFrame:
    """Synthetic positives for training fold ``fold`` (rows of other folds only), up to ratio x negatives."""
    matrix, folds = _matrix_and_folds(spark, base_dir)
    train = matrix.join(folds.where(F.col("fold") != fold).select("borrower_id"), "borrower_id")
    out = smote_for_fold(train.select("borrower_id", "label", *M.ALL_COLUMNS), M.ALL_COLUMNS, ratio, seed=fold)
    return out.withColumn("synthetic", F.col("borrower_id").startswith("synthetic-"))
