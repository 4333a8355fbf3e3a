"""Explanations: exact linear contributions, integrated gradients of a logistic
scorer, and summaries of stored per-feature attributions.

All work is grouped by (model, borrower) or (model, feature); a borrower's
explanation has a fixed number of rows (features x months), so per-borrower
windows stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borrowscope.operators.evaluation import risk_band

IG_STEPS = 50
RELIABLE_DELTA = 1.0
NEGLIGIBLE = 1e-8


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def linear_inputs(borrower_means: DataFrame, weights: DataFrame) -> DataFrame:
    """(model_version, borrower_id, feature, value, z, weight) for every non-intercept weight."""
    feats = [r.feature for r in weights.where(F.col("position") > 0).select("feature").distinct().collect()]
    long = borrower_means.select("borrower_id", *feats).unpivot(["borrower_id"], feats, "feature", "value")
    w = weights.where(F.col("position") > 0).select("model_version", "feature", "weight", "baseline_mean", "baseline_std")
    j = long.join(F.broadcast(w), "feature")
    return j.withColumn("z", (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std"))


def _intercepts(weights: DataFrame) -> DataFrame:
    return weights.where(F.col("position") == 0).select("model_version", F.col("weight").alias("intercept"))


def linear_attribution(borrower_means: DataFrame, weights: DataFrame) -> DataFrame:
    x = linear_inputs(borrower_means, weights).withColumn("attribution", F.col("weight") * F.col("z"))
    logit = F.sum("attribution").over(Window.partitionBy("model_version", "borrower_id"))
    x = x.join(F.broadcast(_intercepts(weights)), "model_version")
    return x.select("model_version", "borrower_id", "feature", "value", "attribution",
                    _sigmoid(F.col("intercept") + logit).alias("probability"))


def linear_probabilities(borrower_means: DataFrame, weights: DataFrame) -> DataFrame:
    """Probability per (model_version, borrower_id)."""
    x = linear_inputs(borrower_means, weights)
    s = x.groupBy("model_version", "borrower_id").agg(F.sum(F.col("weight") * F.col("z")).alias("_s"))
    s = s.join(F.broadcast(_intercepts(weights)), "model_version")
    return s.select("model_version", "borrower_id", _sigmoid(F.col("intercept") + F.col("_s")).alias("probability"))


def integrated_gradients_linear(borrower_means: DataFrame, weights: DataFrame, steps: int = IG_STEPS) -> DataFrame:
    """Integrated gradients of sigmoid(b + w.z) from the mean-z baseline, trapezoid rule.

    For a logistic scorer the path gradient is w * sigma'(logit), so the
    integral reduces to one weighted sum over the path logits, evaluated with
    higher-order array functions inside the JVM.
    """
    x = linear_inputs(borrower_means, weights)
    base = x.groupBy("model_version", "feature").agg(F.avg("z").alias("b"))
    x = x.join(F.broadcast(base), ["model_version", "feature"])
    per = Window.partitionBy("model_version", "borrower_id")
    x = x.join(F.broadcast(_intercepts(weights)), "model_version")
    x = (x.withColumn("zx", F.col("intercept") + F.sum(F.col("weight") * F.col("z")).over(per))
         .withColumn("zb", F.col("intercept") + F.sum(F.col("weight") * F.col("b")).over(per)))
    k = F.sequence(F.lit(0), F.lit(steps))

    def term(i):
        t = i.cast("double") / steps
        s = _sigmoid(F.col("zb") + t * (F.col("zx") - F.col("zb")))
        wk = F.when((i == 0) | (i == steps), F.lit(0.5 / steps)).otherwise(F.lit(1.0 / steps))
        return wk * s * (1 - s)

    avg = F.aggregate(F.transform(k, term), F.lit(0.0), lambda acc, v: acc + v)
    x = x.withColumn("attribution", F.col("weight") * (F.col("z") - F.col("b")) * avg)
    delta = F.sum("attribution").over(per) - (_sigmoid(F.col("zx")) - _sigmoid(F.col("zb")))
    return x.select("model_version", "borrower_id", "feature", "attribution", delta.alias("delta"),
                    (F.abs(delta) < RELIABLE_DELTA).alias("reliable"))


def attribution_reliability(attr: DataFrame) -> DataFrame:
    per = attr.select("model", "borrower_id", "convergence_delta").distinct()
    stats = per.groupBy("model").agg(
        F.count(F.lit(1)).alias("computed"),
        F.count_if(F.abs("convergence_delta") < RELIABLE_DELTA).alias("valid"),
        F.median(F.abs("convergence_delta")).alias("median_abs_delta"))
    missing = attr.groupBy("model").agg(F.count_if(F.col("attribution").isNull()).alias("missing_values"))
    return stats.join(missing, "model").select("model", "computed", "valid",
                                               (F.col("computed") - F.col("valid")).alias("discarded"),
                                               "median_abs_delta", "missing_values")


def _reliable(attr: DataFrame) -> DataFrame:
    return attr.where(F.col("attribution").isNotNull() & (F.abs("convergence_delta") < RELIABLE_DELTA))


def feature_importance(attr: DataFrame) -> DataFrame:
    imp = _reliable(attr).groupBy("model", "stream", "feature").agg(
        F.avg(F.abs("attribution")).alias("importance"), F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), "feature", "stream"))
    return imp.select("model", "stream", "feature", "importance", "n", rank.alias("rank"))


def attribution_by_month(attr: DataFrame) -> DataFrame:
    t = _reliable(attr).where(F.col("stream") == "temporal")
    return t.groupBy("model", "step", "label").agg(F.avg(F.abs("attribution")).alias("mean_abs"),
                                                   F.count(F.lit(1)).alias("n"))


def driver_name(stream: Column, step: Column, feature: Column) -> Column:
    return F.when(stream == "temporal",
                  F.concat(F.lit("month_"), (step + 1).cast("string"), F.lit("_"), feature)).otherwise(feature)


def top_drivers(attr: DataFrame, k: int = 5) -> DataFrame:
    items = attr.where(F.col("attribution").isNotNull()).withColumn(
        "driver", driver_name(F.col("stream"), F.col("step"), F.col("feature")))
    per = Window.partitionBy("model", "borrower_id")
    ranked = items.withColumn("_max", F.max(F.abs("attribution")).over(per)).where(F.col("_max") >= NEGLIGIBLE)
    ranked = ranked.withColumn("rank", F.row_number().over(per.orderBy(F.abs("attribution").desc(), "driver")))
    return ranked.where(F.col("rank") <= k).select(
        "model", "borrower_id", "rank", "driver", "value", "attribution",
        F.when(F.col("attribution") > 0, "increased").otherwise("reduced").alias("direction"))


def signed_attribution_flow(attr: DataFrame) -> DataFrame:
    tot = attr.groupBy("model", "borrower_id", "feature").agg(
        F.sum(F.coalesce(F.col("attribution"), F.lit(0.0))).alias("total"))
    m = F.max(F.abs("total")).over(Window.partitionBy("model", "borrower_id"))
    tot = tot.withColumn("_m", m)

    def share(c: Column) -> Column:
        return F.when(F.col("_m") == 0, F.lit(0.0)).otherwise(c / F.col("_m"))

    return tot.select("model", "borrower_id", "feature", "total",
                      share(F.greatest(F.col("total"), F.lit(0.0))).alias("positive_share"),
                      share(F.greatest(-F.col("total"), F.lit(0.0))).alias("negative_share"))


def borrower_explorer(attr: DataFrame, predictions: DataFrame,
                      explained_models=("hybrid_lstm", "cross_attention")) -> DataFrame:
    people = attr.groupBy("borrower_id").agg(F.max("label").alias("label"))
    probs = (predictions.where((F.col("config") == "baseline") & F.col("model").isin("hybrid_lstm", "logreg"))
             .groupBy("borrower_id").agg(
                 F.max(F.when(F.col("model") == "hybrid_lstm", F.col("probability"))).alias("prob_hybrid"),
                 F.max(F.when(F.col("model") == "logreg", F.col("probability"))).alias("prob_logreg")))
    rel = attr.groupBy("borrower_id").agg(*[
        F.max(F.when(F.col("model") == m, F.abs("convergence_delta") < RELIABLE_DELTA)).alias(f"reliable_{m}")
        for m in explained_models])
    top = top_drivers(attr, 1).groupBy("borrower_id").agg(*[
        F.max(F.when(F.col("model") == m, F.col("driver"))).alias(f"driver_{m}") for m in explained_models])
    return (people.join(probs, "borrower_id", "left").join(rel, "borrower_id", "left")
            .join(top, "borrower_id", "left")
            .select("borrower_id", "label", "prob_hybrid", "prob_logreg",
                    *[f"reliable_{m}" for m in explained_models], *[f"driver_{m}" for m in explained_models]))


def explanation_documents(attr: DataFrame, predictions: DataFrame) -> DataFrame:
    """One explanation for the loan officer per model and borrower with reliable attributions.

    Gives the predicted risk and its band, the top drivers each with a sentence, and a summary. Without a stored score, band and summary are NULL.
    """
    reliable = attr.groupBy("model", "borrower_id").agg(F.bool_and(F.abs("convergence_delta") < RELIABLE_DELTA).alias("ok")).where("ok").drop("ok")
    sentence = F.concat("driver", F.lit(" "), "direction", F.lit(" the predicted default risk for this borrower."))
    item = F.struct("rank", F.col("driver").alias("feature"), "value", "attribution", sentence.alias("plain_language"))
    drivers = top_drivers(attr).groupBy("model", "borrower_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    risk = predictions.where(F.col("config") == "baseline").select("model", "borrower_id", F.col("probability").alias("predicted_default_risk"))
    rows = drivers.join(reliable, ["model", "borrower_id"]).join(risk, ["model", "borrower_id"], "left").withColumn("risk_band", risk_band(F.col("predicted_default_risk")))
    # As a decimal, the score is the number that was stored, so halves are rounded up as written.
    percent = F.round(F.col("predicted_default_risk").cast("string").cast("decimal(38,18)") * 100, 1).cast("decimal(5,1)").cast("string")
    first = F.array_join(F.transform(F.slice("items", 1, 3), lambda i: i["plain_language"]), "; ")
    return rows.select(
        "model", "borrower_id", "predicted_default_risk", "risk_band",
        F.transform("items", lambda i: F.struct(i["feature"].alias("feature"), i["value"].alias("value"), i["attribution"].alias("attribution"),
                                                i["plain_language"].alias("plain_language"))).alias("main_drivers"),
        F.concat(F.lit("The borrower has a "), "risk_band", F.lit(" predicted default risk ("), percent, F.lit("%). Main model drivers: "), first,
                 F.lit(".")).alias("loan_officer_summary"))
