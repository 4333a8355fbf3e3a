"""Integrated gradients of the hybrid network, each borrower explained by the fold model that held it out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.operators import recurrent as R
from borrowscope.operators.datasets import SEQUENCE_FEATURES, STATIC_FEATURES
from borrowscope.operators.explain import RELIABLE_DELTA

_ROWS = 2000


def input_gradients(arch: R.Architecture, flat: np.ndarray, cache, dlogit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients with respect to the sequence [n, T, F] and the static inputs [n, S], given those of the logits."""
    p = arch.unpack(flat)
    steps, _, static_before, _, head_before, _ = cache
    h = arch.hidden
    joint = (np.outer(dlogit, p["w2"]) * (head_before > 0)) @ p["W1"].T
    static = (joint[:, h:] * (static_before > 0)) @ p["Ws"].T
    sequence = np.zeros((len(dlogit), arch.seq_len, arch.seq_features))
    state = joint[:, :h]
    for t in range(arch.seq_len - 1, -1, -1):
        _, before, keep, reset, _, candidate = steps[t]
        to_candidate = state * (1.0 - keep) * (1.0 - candidate * candidate)
        through_reset = to_candidate @ p["U"][:, 2 * h:].T
        gates = np.concatenate([state * (before - candidate) * keep * (1.0 - keep), through_reset * before * reset * (1.0 - reset)], axis=1)
        sequence[:, t] = np.concatenate([gates, to_candidate], axis=1) @ p["W"].T
        state = state * keep + through_reset * reset + gates @ p["U"][:, :2 * h].T
    return sequence, static


def integrate(arch: R.Architecture, flat: np.ndarray, sequence: np.ndarray, static: np.ndarray,
              from_sequence: np.ndarray, from_static: np.ndarray, steps: int) -> np.ndarray:
    """Attributions [n, T * F + S] of the probability along the straight line from one baseline, by the trapezoid rule."""
    by_sequence, by_static = sequence - from_sequence, static - from_static
    total = np.zeros((len(static), arch.seq_len * arch.seq_features + arch.static_features))
    for i in range(steps + 1):
        logit, cache = R.forward(arch, flat, from_sequence + by_sequence * (i / steps), from_static + by_static * (i / steps))
        p = R._sigmoid(logit)
        gradients = input_gradients(arch, flat, cache, p * (1.0 - p))
        total += np.concatenate([gradients[0].reshape(len(total), -1), gradients[1]], axis=1) * ((0.5 if i in (0, steps) else 1.0) / steps)
    return total * np.concatenate([by_sequence.reshape(len(total), -1), by_static], axis=1)


def fold_baselines(data: DataFrame, k: int) -> np.ndarray:
    """Mean of every model input, sequence first, over the borrowers that trained each fold model; NaN without any value."""
    columns = R.SEQ_COLUMNS + STATIC_FEATURES
    present = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns]
    sums = np.zeros((2, k, len(columns)))
    for row in data.groupBy("fold").agg(*(F.sum(c) for c in present), *(F.count(c) for c in present)).collect():
        sums[:, row["fold"]] = np.array([v or 0 for v in row[1:]], float).reshape(2, -1)
    total, count = sums.sum(axis=1, keepdims=True) - sums
    return np.where(count > 0, total / np.maximum(count, 1), np.nan)


def held_out_attributions(data: DataFrame, model: R.TrainedHybrid, steps: int = 50) -> DataFrame:
    """One row per borrower and model input, with the score that the inputs' attributions explain.

    ``data`` are the prepared training rows. A fold model's baseline is the mean of each input over the borrowers that trained it.
    ``value`` is the scaled input; ``convergence_delta`` is what the attributions miss of the difference between the borrower's
    and the baseline's probability, and an explanation is reliable while that stays below one.
    """
    arch, params, scaling = model.arch, model.params, model.scaling
    baselines = fold_baselines(data, len(params))
    split = arch.seq_len * arch.seq_features

    def run(batches):
        import pandas as pd
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                flat = params[fold]
                start = scaling[fold].apply(baselines[fold, :split].reshape(1, arch.seq_len, -1), baselines[fold, None, split:])
                from_score = float(R.probability(arch, flat, *start)[0])
                for first in range(0, len(rows), _ROWS):
                    part = rows.iloc[first:first + _ROWS]
                    inputs = scaling[fold].apply(*R._arrays(part, R.SEQ_COLUMNS, STATIC_FEATURES, arch))
                    found = integrate(arch, flat, *inputs, *start, steps)
                    score = R.probability(arch, flat, *inputs)
                    yield pd.DataFrame({
                        "borrower_id": part["borrower_id"], "fold": part["fold"].astype("int32"), "label": part["label"].astype("int32"),
                        "values": list(np.concatenate([inputs[0].reshape(len(part), -1), inputs[1]], axis=1)), "attributions": list(found),
                        "probability": score, "baseline_probability": from_score,
                        "convergence_delta": found.sum(axis=1) - (score - from_score)})

    names = [F.struct(F.lit("temporal").alias("stream"), F.lit(step).alias("step"), F.lit(f).alias("feature"))
             for step in range(arch.seq_len) for f in SEQUENCE_FEATURES]
    names += [F.struct(F.lit("static").alias("stream"), F.lit(None).cast("int").alias("step"), F.lit(f).alias("feature")) for f in STATIC_FEATURES]
    explained = data.select("borrower_id", "fold", "label", *R.SEQ_COLUMNS, *STATIC_FEATURES).mapInPandas(
        run, "borrower_id string, fold int, label int, values array<double>, attributions array<double>, "
             "probability double, baseline_probability double, convergence_delta double")
    rows = explained.withColumn("input", F.explode(F.arrays_zip(F.array(*names).alias("name"), F.col("values").alias("value"), F.col("attributions").alias("attribution"))))
    return rows.select("borrower_id", "fold", "label", "input.name.*", "input.value", "input.attribution", "probability", "baseline_probability",
                       "convergence_delta", (F.abs("convergence_delta") < RELIABLE_DELTA).alias("reliable"))
