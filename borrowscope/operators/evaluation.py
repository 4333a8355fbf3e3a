"""Ranking and threshold metrics of scored borrowers, many models at once.

Every metric is computed per group (model and configuration, optionally fold)
in one job. Curve metrics first reduce the scored rows to one row per distinct
score in each group (tied scores form one point), so the only ordered window
runs over distinct scores, never over all scored rows of a group. Scores are
stored rounded, which bounds the number of distinct values per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borrowscope.functions.prefix import running_counts

GROUP = ("model", "config")
F1_EPS = 1e-9


def scored(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("probability").isNotNull())


def score_levels(predictions: DataFrame, keys=GROUP) -> DataFrame:
    """One row per group and distinct score with counts at and above it.

    Columns: keys, threshold, n_at, tp_at, neg_at, cn, ctp (cumulative over
    scores >= threshold), pos, neg, n (group totals).
    """
    keys = list(keys)
    levels = (scored(predictions).groupBy(*keys, F.col("probability").alias("threshold"))
              .agg(F.count(F.lit(1)).alias("n_at"), F.sum("label").cast("bigint").alias("tp_at")))
    # Cumulative counts over scores >= threshold: a bucketed prefix sum, so a
    # group with many distinct scores is still ordered across many tasks.
    run = running_counts(levels, keys, "threshold", "n_at", descending=True, extra=("tp_at",)).select(
        *keys, "threshold", "n_at", "tp_at", F.col("through").alias("cn"), F.col("through_tp_at").alias("ctp"))
    totals = levels.groupBy(*keys).agg(F.sum("tp_at").alias("pos"), F.sum("n_at").alias("n"))
    return (run.join(totals, keys)
            .select(*keys, "threshold", "n_at", "tp_at", (F.col("n_at") - F.col("tp_at")).alias("neg_at"),
                    "cn", "ctp", "pos", "n")
            .withColumn("neg", F.col("n") - F.col("pos")))


def _div0(num: Column, den: Column) -> Column:
    """num/den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def pr_curve(predictions: DataFrame, keys=GROUP) -> DataFrame:
    lv = score_levels(predictions, keys)
    return lv.select(*keys, "threshold", F.col("ctp").alias("tp"), (F.col("cn") - F.col("ctp")).alias("fp"),
                     (F.col("ctp") / F.col("cn")).alias("precision"),
                     F.when(F.col("pos") > 0, F.col("ctp") / F.col("pos")).alias("recall"))


def roc_curve(predictions: DataFrame, keys=GROUP) -> DataFrame:
    lv = score_levels(predictions, keys)
    return lv.select(*keys, "threshold",
                     F.when(F.col("neg") > 0, (F.col("cn") - F.col("ctp")) / F.col("neg")).alias("fpr"),
                     F.when(F.col("pos") > 0, F.col("ctp") / F.col("pos")).alias("tpr"))


def ranking_summary(predictions: DataFrame, keys=GROUP) -> DataFrame:
    """n, pos, average precision, ROC AUC and best-F1 point per group."""
    lv = score_levels(predictions, keys)
    precision = F.col("ctp") / F.col("cn")
    recall = F.when(F.col("pos") > 0, F.col("ctp") / F.col("pos"))
    f1 = 2 * precision * recall / (precision + recall + F.lit(F1_EPS))
    lv = lv.withColumn("p", precision).withColumn("r", recall).withColumn("f1", f1)
    pairs = F.col("neg_at") * (F.col("ctp") - F.col("tp_at")) + 0.5 * F.col("tp_at") * F.col("neg_at")
    return lv.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("pos").alias("pos"),
        F.when(F.first("pos") > 0, F.sum(F.try_divide(F.col("tp_at"), F.col("pos")) * F.col("p"))).alias("average_precision"),
        F.when(F.first("pos") * F.first("neg") > 0,
               F.try_divide(F.sum(pairs), F.first("pos") * F.first("neg"))).otherwise(F.lit(0.0)).alias("roc_auc"),
        F.min_by(F.struct(F.col("threshold"), F.col("p").alias("precision"), F.col("r").alias("recall"),
                          F.col("f1")),
                 F.struct(-F.coalesce(F.col("f1"), F.lit(-1.0)), F.col("threshold"))).alias("best"),
    )


def average_precision(predictions: DataFrame, keys=GROUP) -> DataFrame:
    return ranking_summary(predictions, keys).select(*keys, "n", "pos", "average_precision")


def roc_auc(predictions: DataFrame, keys=GROUP) -> DataFrame:
    return ranking_summary(predictions, keys).select(*keys, "roc_auc")


def best_f1_threshold(predictions: DataFrame, keys=GROUP) -> DataFrame:
    return ranking_summary(predictions, keys).select(*keys, "best.threshold", "best.precision",
                                                     "best.recall", "best.f1")


def youden_threshold(predictions: DataFrame, keys=GROUP) -> DataFrame:
    lv = score_levels(predictions, keys).where((F.col("pos") > 0) & (F.col("neg") > 0))
    lv = lv.select(*keys, "threshold", (F.col("ctp") / F.col("pos")).alias("tpr"),
                   ((F.col("cn") - F.col("ctp")) / F.col("neg")).alias("fpr"))
    lv = lv.withColumn("j", F.col("tpr") - F.col("fpr"))
    best = lv.groupBy(*keys).agg(F.min_by(F.struct("threshold", "tpr", "fpr", "j"),
                                          F.struct(-F.col("j"), F.col("threshold"))).alias("b"))
    return best.select(*keys, "b.threshold", "b.tpr", "b.fpr", "b.j")


def confusion_counts(predictions: DataFrame, threshold, keys=GROUP) -> DataFrame:
    """tp, fp, tn, fn per group; threshold is a number or a column of the input."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = (F.col("probability") >= thr)
    lab = F.col("label") == 1
    return scored(predictions).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & lab).alias("tp"), F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & ~lab).alias("tn"), F.count_if(~pred & lab).alias("fn"))


def with_rates(counts: DataFrame) -> DataFrame:
    p = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    return (counts.withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("n"))
            .withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", _f1(F.col("precision"), F.col("recall"))))


def threshold_metrics(predictions: DataFrame, threshold: float = 0.5, keys=GROUP) -> DataFrame:
    return with_rates(confusion_counts(predictions, threshold, keys)).select(
        *keys, "n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame, threshold: float = 0.5, keys=GROUP) -> DataFrame:
    counts = confusion_counts(predictions, threshold, keys)
    cells = F.explode(F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("predicted"), F.col("tp").alias("count"))))
    return counts.select(*keys, cells.alias("c")).select(*keys, "c.label", "c.predicted", "c.count")


def classification_report(predictions: DataFrame, threshold: float = 0.5, keys=GROUP) -> DataFrame:
    c = confusion_counts(predictions, threshold, keys)
    p1, r1 = _div0(F.col("tp"), F.col("tp") + F.col("fp")), _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _div0(F.col("tn"), F.col("tn") + F.col("fn")), _div0(F.col("tn"), F.col("tn") + F.col("fp"))
    c = c.select(*keys, "n", p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 (F.col("tn") + F.col("fp")).alias("s0"), (F.col("tp") + F.col("fn")).alias("s1"),
                 ((F.col("tp") + F.col("tn")) / F.col("n")).alias("acc"))
    c = c.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1_", _f1(F.col("p1"), F.col("r1")))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    def wavg(a, b):
        return (a * F.col("s0") + b * F.col("s1")) / F.col("n")

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        row("weighted avg", wavg(F.col("p0"), F.col("p1")), wavg(F.col("r0"), F.col("r1")),
            wavg(F.col("f0"), F.col("f1_")), F.col("n")))
    return c.select(*keys, F.explode(rows).alias("x")).select(*keys, "x.*")


def precision_at_recall(predictions: DataFrame, target_recall: float = 0.5, keys=GROUP) -> DataFrame:
    """First cut (score descending, borrower_id ascending) whose recall reaches the target.

    The crossing score level is found on the distinct-score table; only rows
    tied at that one level are then ordered by borrower_id.
    """
    keys = list(keys)
    t = float(target_recall)
    lv = score_levels(predictions, keys).where(F.col("pos") > 0)
    crossing = (lv.where(F.col("ctp") / F.col("pos") >= t)
                .groupBy(*keys).agg(F.max_by(F.struct("threshold", "cn", "ctp", "n_at", "tp_at", "pos"),
                                             F.col("threshold")).alias("c"))
                .select(*keys, "c.*"))
    totals = lv.groupBy(*keys).agg(F.first("n").alias("n"), F.first("pos").alias("pos_total"))
    tied = (scored(predictions).join(crossing, keys, "inner")
            .where(F.col("probability") == F.col("threshold")))
    within = Window.partitionBy(*keys).orderBy("borrower_id").rowsBetween(Window.unboundedPreceding, 0)
    tied = tied.select(*keys, "borrower_id", "pos",
                       (F.col("cn") - F.col("n_at") + F.row_number().over(
                           Window.partitionBy(*keys).orderBy("borrower_id"))).alias("i"),
                       (F.col("ctp") - F.col("tp_at") + F.sum("label").over(within)).alias("tp_i"))
    cut = (tied.where(F.col("tp_i") / F.col("pos") >= t)
           .groupBy(*keys).agg(F.min_by(F.struct("i", "tp_i"), F.col("i")).alias("cut")))
    out = totals.join(cut, keys, "left")
    n_flagged = F.coalesce(F.col("cut.i"), F.col("n"))
    tp = F.coalesce(F.col("cut.tp_i"), F.col("pos_total"))
    return out.select(*keys, F.lit(t).alias("target_recall"), n_flagged.cast("bigint").alias("n_flagged"),
                      (tp / n_flagged).alias("precision"), (tp / F.col("pos_total")).alias("recall"))


def pooled_oof_metrics(predictions: DataFrame, keys=GROUP) -> DataFrame:
    """The pooled metric row per group at its best-F1 threshold."""
    keys = list(keys)
    summary = ranking_summary(predictions, keys)
    thr = summary.select(*keys, F.col("best.threshold").alias("selected_threshold"))
    counts = (scored(predictions).join(thr, keys, "inner")
              .groupBy(*keys, "selected_threshold").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("probability") >= F.col("selected_threshold")) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("probability") >= F.col("selected_threshold")) & (F.col("label") != 1)).alias("fp"),
        F.count_if((F.col("probability") < F.col("selected_threshold")) & (F.col("label") != 1)).alias("tn"),
        F.count_if((F.col("probability") < F.col("selected_threshold")) & (F.col("label") == 1)).alias("fn")))
    rates = with_rates(counts)
    par = precision_at_recall(predictions, 0.5, keys).select(
        *keys, F.col("precision").alias("precision_at_recall_05"),
        F.col("recall").alias("recall_at_recall_05"), F.col("n_flagged").alias("n_flagged_at_recall_05"))
    ranks = summary.select(*keys, "pos", "average_precision", "roc_auc")
    return (rates.join(ranks, keys).join(par, keys, "left")
            .select(*keys, F.col("n").alias("n_total"), F.col("pos").alias("n_positives"), "selected_threshold",
                    "accuracy", "precision", "recall", "f1", "average_precision",
                    F.when((F.col("pos") > 0) & (F.col("pos") < F.col("n")), F.col("roc_auc")).alias("roc_auc"),
                    "precision_at_recall_05", "recall_at_recall_05", "n_flagged_at_recall_05"))


def lift_over_random(predictions: DataFrame, keys=GROUP) -> DataFrame:
    keys = list(keys)
    s = ranking_summary(predictions, keys).withColumn("base_rate", F.col("pos") / F.col("n"))
    s = s.withColumn("lift", F.when(F.col("base_rate") > 0, F.col("average_precision") / F.col("base_rate")))
    rank = F.row_number().over(Window.orderBy(F.col("lift").desc_nulls_last(), *keys))
    return s.select(*keys, "base_rate", "average_precision", "lift", rank.alias("rank"))


def model_comparison(pooled: DataFrame, keys=GROUP) -> DataFrame:
    keys = list(keys)
    lift = F.try_divide(F.col("average_precision"), F.col("n_positives") / F.col("n_total"))
    out = pooled.withColumn("lift", lift)
    rank = F.row_number().over(Window.orderBy(F.col("f1").desc_nulls_last(), F.col("lift").desc_nulls_last(), *keys))
    return out.select(*keys, "f1", "precision", "recall", "average_precision", "roc_auc", "lift",
                      rank.alias("rank"))


def fold_summary(predictions: DataFrame, keys=GROUP) -> DataFrame:
    k = list(keys) + ["fold"]
    s = ranking_summary(predictions, k)
    return s.select(*k, "n", F.col("pos").alias("positives"), "roc_auc", "average_precision")


def val_to_test_threshold(predictions: DataFrame, val_fold: int = 3, test_fold: int = 4, keys=GROUP) -> DataFrame:
    keys = list(keys)
    val = predictions.where(F.col("fold") == val_fold)
    thr = ranking_summary(val, keys).select(*keys, F.col("best.threshold").alias("threshold"))
    test = predictions.where(F.col("fold") == test_fold).join(thr, keys, "inner")
    counts = with_rates(confusion_counts(test, F.col("threshold"), keys + ["threshold"]))
    return counts.select(*keys, "threshold", F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1")


def best_true_positive(predictions: DataFrame, threshold: float = 0.5, keys=GROUP) -> DataFrame:
    keys = list(keys)
    hits = scored(predictions).where((F.col("label") == 1) & (F.col("probability") >= threshold))
    best = hits.groupBy(*keys).agg(F.min_by(F.struct("borrower_id", "probability", "fold"),
                                            F.struct(-F.col("probability"), F.col("borrower_id"))).alias("b"))
    return best.select(*keys, "b.borrower_id", "b.probability", "b.fold")


def _top_rows(rows: DataFrame, keys, k: int, descending: bool) -> DataFrame:
    """The k first rows per group by probability (then borrower_id), exactly.

    A cut score per group is found on the distinct-score counts, then only
    rows on the right side of it are ranked, so no window sees a whole group.
    """
    keys = list(keys)
    order = F.col("probability").desc() if descending else F.col("probability").asc()
    levels = rows.groupBy(*keys, "probability").agg(F.count(F.lit(1)).alias("c"))
    levels = running_counts(levels, keys, "probability", "c", descending=descending)
    cut = levels.where(F.col("before") < k).select(*keys, "probability")
    kept = rows.join(cut, keys + ["probability"], "left_semi")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order, F.col("borrower_id")))
    return kept.withColumn("rank", rank).where(F.col("rank") <= k)


def extreme_risk_borrowers(predictions: DataFrame, k: int = 10, keys=GROUP) -> DataFrame:
    keys = list(keys)
    rows = scored(predictions)
    high = _top_rows(rows.where(F.col("label") == 1), keys, k, True).withColumn("group_name", F.lit("highest_positive"))
    low = _top_rows(rows.where(F.col("label") == 0), keys, k, False).withColumn("group_name", F.lit("lowest_negative"))
    cols = [*keys, "group_name", "rank", "borrower_id", "probability"]
    return high.select(*cols).unionByName(low.select(*cols))


def risk_band(p: Column) -> Column:
    return F.when(p.isNull(), F.lit(None)).when(p >= 0.60, "high").when(p < 0.35, "low").otherwise("moderate")


def risk_bands(predictions: DataFrame, keys=GROUP) -> DataFrame:
    keys = list(keys)
    rows = predictions.withColumn("band", risk_band(F.col("probability")))
    counts = rows.groupBy(*keys, "band").agg(F.count(F.lit(1)).alias("band_count"))
    joined = rows.alias("r").join(counts.alias("c"),
                                  [F.col(f"r.{k}") == F.col(f"c.{k}") for k in keys]
                                  + [F.col("r.band").eqNullSafe(F.col("c.band"))], "inner")
    return joined.select(*[F.col(f"r.{k}") for k in keys], "r.borrower_id", "r.probability", "r.band", "c.band_count")


def fold_calibration(predictions: DataFrame, keys=GROUP) -> DataFrame:
    """Ten bins of scores per fold with their mean score and default rate; a score at a cut belongs to the upper bin."""
    cuts = F.array(*(F.lit(i / 10) for i in range(1, 10)))
    rows = scored(predictions).withColumn("bin", F.size(F.filter(cuts, lambda cut: cut <= F.col("probability"))))
    return rows.groupBy(*keys, "fold", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"), F.avg("probability").alias("mean_score"),
        F.avg((F.col("label") == 1).cast("double")).alias("default_rate"))
