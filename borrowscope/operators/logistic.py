"""Many penalised logistic models over the same rows, fitted together.

A grid of settings times the folds of a cross-validation differs only in
penalties, class weights and left-out rows. One pass over the data sums every
model's loss, gradient and curvature at once (fixed size: features squared for
each model); the driver solves each small penalised step. Some ten to twenty
passes fit all models, instead of that many for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Setting:
    """Inverse penalty ``c``, share of the L1 penalty, and how far positives are weighted towards balance (None: n / 2n_class)."""

    name: str
    c: float = 1.0
    l1_ratio: float = 0.0
    strength: float | None = None
    sample: str = ""


def fold_scales(rows: DataFrame, features: list[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation (0 becomes 1) of each feature over the training rows of each fold."""
    parts = {r[0]: np.array(r[1:], float) for r in rows.groupBy("fold").agg(
        F.count("*"), *[F.avg(c) for c in features], *[F.var_pop(c) for c in features]).collect()}
    d, means, deviations = len(features), [], []
    for fold in range(k):
        own = np.array([v for f, v in parts.items() if f != fold])
        n, m, v = own[:, :1], own[:, 1:d + 1], own[:, d + 1:]
        mean = (n * m).sum(0) / n.sum()
        deviation = np.sqrt((n * (v + (m - mean)**2)).sum(0) / n.sum())
        means.append(mean)
        deviations.append(np.where(deviation == 0, 1, deviation))
    return np.array(means), np.array(deviations)


def _step(beta: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, setting: Setting, rounds: int = 1000) -> np.ndarray:
    """The minimiser of the local quadratic plus penalty; the last weight is the free intercept.

    With an L1 part, smooth and absolute terms are minimised in turn and held together by multipliers.
    """
    l1, l2 = setting.l1_ratio / setting.c, (1 - setting.l1_ratio) / setting.c
    free = np.append(np.ones(len(beta) - 1), 0.0)
    smooth, toward = curvature + np.diag(free * l2 + 1e-9), curvature @ beta - gradient
    if not l1:
        return np.linalg.solve(smooth, toward)
    hold = np.trace(curvature) / len(beta) + 1e-9
    inverse = np.linalg.inv(smooth + hold * np.eye(len(beta)))
    new, gap = beta.copy(), np.zeros(len(beta))
    for _ in range(rounds):
        point = inverse @ (toward + hold * (new - gap))
        last, moved = new, point + gap
        new = np.sign(moved) * np.maximum(np.abs(moved) - free * l1 / hold, 0)
        gap = moved - new
        if max(np.abs(new - last).max(), np.abs(new - point).max()) < 1e-8:
            break
    return new


def fit_folds(rows: DataFrame, features: list[str], settings: list[Setting], k: int, means: np.ndarray, deviations: np.ndarray,
              passes: int = 30, tolerance: float = 1e-7) -> np.ndarray:
    """Weights (fold, setting, feature + intercept) on standardised features.

    ``rows`` has label, fold, the features, and ``sample``: rows with "" train every
    model but that of their own fold; others only the model of their fold with a
    setting of that sample. Each model minimises the weighted sum of losses plus
    the penalty over ``c``.
    """
    counts = {(r["fold"], r["sample"], r["label"]): r["count"] for r in rows.groupBy("fold", "sample", F.col("label").cast("int").alias("label")).count().collect()}
    weights = np.ones((k, len(settings), 2))
    for f in range(k):
        for s, setting in enumerate(settings):
            own = [sum(n for (fold, sample, y), n in counts.items() if y == label and (fold != f if sample == "" else (fold, sample) == (f, setting.sample)))
                   for label in (0, 1)]
            if setting.strength is None:
                weights[f, s] = [sum(own) / (2 * max(n, 1)) for n in own]
            else:
                weights[f, s, 1] = 1 + setting.strength * (own[0] / max(own[1], 1) - 1)
    d = len(features) + 1
    beta = np.zeros((k, len(settings), d))
    upper = np.triu_indices(d)

    def totals(at: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((k, len(settings), 1 + d + len(upper[0])))
            for batch in batches:
                x, y = batch[features].to_numpy(float), batch["label"].to_numpy(int)
                for f in range(k):
                    z = np.append((x - means[f]) / deviations[f], np.ones((len(x), 1)), 1)
                    for s, setting in enumerate(settings):
                        in_fold = batch["fold"] == f
                        use = np.where(batch["sample"] == "", ~in_fold, in_fold & (batch["sample"] == setting.sample))
                        own, label = z[use], y[use]
                        logit = own @ at[f, s]
                        w, p = weights[f, s][label], 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
                        sums[f, s, 0] += (w * (np.logaddexp(0, logit) - label * logit)).sum()
                        sums[f, s, 1:d + 1] += own.T @ (w * (p - label))
                        sums[f, s, d + 1:] += ((own * (w * p * (1 - p))[:, None]).T @ own)[upper]
            yield pd.DataFrame({"model": np.arange(k * len(settings)), "sums": list(sums.reshape(k * len(settings), -1))})

        out = rows.mapInPandas(run, "model int, sums array<double>").groupBy("model").agg(
            vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()
        return np.array([r["sums"] for r in sorted(out, key=lambda r: r["model"])]).reshape(k, len(settings), -1)

    def penalty(s: int, b: np.ndarray) -> float:
        r = settings[s].l1_ratio
        return (r * np.abs(b[:-1]).sum() + (1 - r) / 2 * (b[:-1]**2).sum()) / settings[s].c

    best, trial, active = np.full((k, len(settings)), np.inf), beta.copy(), np.ones((k, len(settings)), bool)
    for _ in range(passes):
        sums = totals(trial)
        for f, s in zip(*np.nonzero(active)):
            now = sums[f, s, 0] + penalty(s, trial[f, s])
            if now > best[f, s] + tolerance * abs(now):
                trial[f, s] = (trial[f, s] + beta[f, s]) / 2  # too far: half the way
                active[f, s] = np.abs(trial[f, s] - beta[f, s]).max() > 1e-9
                continue
            active[f, s] = best[f, s] - now > tolerance * abs(now)
            best[f, s], beta[f, s] = now, trial[f, s]
            curvature = np.zeros((d, d))
            curvature[upper] = sums[f, s, d + 1:]
            curvature = curvature + np.triu(curvature, 1).T
            trial[f, s] = _step(beta[f, s], sums[f, s, 1:d + 1], curvature, settings[s])
        if not active.any():
            break
    return beta


def held_out_scores(rows: DataFrame, features: list[str], settings: list[Setting], beta: np.ndarray, means: np.ndarray,
                    deviations: np.ndarray) -> DataFrame:
    """Each row scored under every setting by the model that left its fold out."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fold = batch["fold"].to_numpy(int)
            z = np.append((batch[features].to_numpy(float) - means[fold]) / deviations[fold], np.ones((len(batch), 1)), 1)
            for s, setting in enumerate(settings):
                logit = (z * beta[fold, s]).sum(1)
                p = np.clip(1 / (1 + np.exp(-np.clip(logit, -500, 500))), 1e-300, 1 - 2.0**-53)
                yield batch[["borrower_id", "fold", "label"]].assign(config=setting.name, probability=p)

    return rows.mapInPandas(run, "borrower_id string, fold int, label int, config string, probability double")
