"""A fitted preprocessing of mixed columns: fills, outlier fences, scales and categories.

Everything that the data decide is found once and kept as a small document, so that later rows are treated
exactly like those it was fitted on, by one list of expressions.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowscope.functions.prefix import exact_quantiles, unpivot, value_levels


def _one_hot(text: Column, categories: list[str]) -> Column:
    return F.transform(F.array(*map(F.lit, categories)), lambda category: (text == category).cast("int"))


@dataclass
class Preprocessing:
    """What was fitted: ``fences`` and ``scales`` are pairs by column, fences of a column without spread are None."""
    fills: dict[str, float]
    text_fills: dict[str, str]
    fences: dict[str, list[float] | None]
    scales: dict[str, list[float]]
    categories: dict[str, list[str]]

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, document: str) -> Preprocessing:
        return cls(**json.loads(document))

    def filled(self) -> dict[str, Column]:
        """Numbers and texts without NULLs."""
        numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in self.fills.items()}
        return numbers | {c: F.coalesce(F.col(c), F.lit(v)) for c, v in self.text_fills.items()}

    def flags(self) -> dict[str, Column]:
        """1 for each filled number outside its column's fences, else 0."""
        return {f"{c}_is_outlier": F.lit(0) if fence is None else ((F.col(c) < fence[0]) | (F.col(c) > fence[1])).cast("int")
                for c, fence in self.fences.items()}

    def encoded(self) -> Column:
        """One entry for each text column and category, 1 where the text is that category; an unknown text has none."""
        return F.concat(*(_one_hot(F.col(c), values) for c, values in self.categories.items()))

    def encoded_names(self) -> list[tuple[int, str, str]]:
        """(position, column, category) of each encoded entry."""
        names = [(c, v) for c, values in self.categories.items() for v in values]
        return [(i, c, v) for i, (c, v) in enumerate(names)]

    def apply(self, frame: DataFrame, keep: list[str]) -> DataFrame:
        """The kept columns, scaled numbers, scaled flags and the encoded texts of every row."""
        frame = frame.select(*keep, *(v.alias(c) for c, v in self.filled().items()))
        frame = frame.select("*", *(v.alias(c) for c, v in self.flags().items()))
        return frame.select(*keep, *(((F.col(c) - mean) / deviation).alias(c) for c, (mean, deviation) in self.scales.items()), self.encoded().alias("encoded"))


def fit_preprocessing(frame: DataFrame, numeric: list[str], text: list[str]) -> Preprocessing:
    """Fit to a stored frame.

    NULL numbers become the median (0 if all are NULL), NULL texts the most frequent value ('Unknown' if all are NULL, ties: the first in byte
    order). Fences lie 1.5 quartile distances outside the quartiles of the filled numbers. Scales are means and population standard deviations,
    0 counting as 1, of filled numbers and flags.
    """
    medians = {r["column_name"]: r["median"] for r in exact_quantiles(unpivot(frame, [], numeric), ["column_name"], "value", {"median": 0.5}).collect()}
    fills = {c: float(medians.get(c) or 0.0) for c in numeric}
    # The categories are as many as the encoded entries of each row.
    found: dict[str, dict[str, int]] = {c: {} for c in text}
    for row in value_levels(unpivot(frame, [], text, cast="string"), ["column_name"], "value").collect():
        found[row["column_name"]][row["value"]] = row["w"]
    text_fills = {c: min(own, key=lambda v: (-own[v], v.encode()), default="Unknown") for c, own in found.items()}
    categories = {c: sorted(own or ["Unknown"], key=str.encode) for c, own in found.items()}

    state = Preprocessing(fills, text_fills, {}, {}, categories)
    filled = frame.select(*(state.filled()[c].alias(c) for c in numeric))
    quartiles = {r["column_name"]: (r["q1"], r["q3"]) for r in exact_quantiles(
        unpivot(filled, [], numeric), ["column_name"], "value", {"q1": 0.25, "q3": 0.75}).collect()}
    for c in numeric:
        low, high = quartiles.get(c, (0.0, 0.0))
        state.fences[c] = [low - 1.5 * (high - low), high + 1.5 * (high - low)] if high != low else None
    flagged = filled.select("*", *(v.alias(c) for c, v in state.flags().items()))
    row = flagged.agg(*(F.avg(c) for c in flagged.columns), *(F.stddev_pop(c) for c in flagged.columns)).first()
    half = len(flagged.columns)
    state.scales = {c: [row[i] or 0.0, row[half + i] or 1.0] for i, c in enumerate(flagged.columns)}
    return state
