"""Quality classifier: an additive model of text statistics with pairwise interactions.

Every feature has a lookup table over its bins, and a few pairs of features
have one over both their bins. Boosting goes round the features in a cycle and
adds a shallow tree of one feature at a time, then of one pair. A score is the
sum of one table entry for each feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowscope.llm import flat

FEATURES = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share", "point_share", "non_ascii_share",
            "distinct_words", "distinct_lines", "words_per_line", "short_words", "longest_word")
#: Texts are taken in blocks of this size, as the arrays made of a block need many times its memory.
_BLOCK_BYTES = 1 << 19
#: Most labelled rows that a model is fitted on; the rest of a larger set is left out by a hash of the doc_id.
MAX_ROWS = 200_000


def _byte_classes() -> dict[str, np.ndarray]:
    codes = np.arange(256)
    text = np.array([chr(c) for c in codes])
    upper, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
    lower, point = (codes >= 97) & (codes <= 122), np.isin(text, list(".,;:!?'\"()-"))
    return {"upper_share": upper, "digit_share": digit, "point_share": point, "non_ascii_share": codes >= 128,
            "symbol_share": (codes > 32) & (codes < 127) & ~(upper | digit | lower | point)}


_CLASSES = _byte_classes()


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a NULL text counts as empty."""
    out = np.zeros((len(column), len(FEATURES)))
    at = {name: i for i, name in enumerate(FEATURES)}
    for first, data, bounds in flat.text_blocks(column, _BLOCK_BYTES):
        rows = out[first:first + len(bounds) - 1]
        size = np.maximum(np.diff(bounds), 1)
        for name, members in _CLASSES.items():
            total = np.append(0, np.cumsum(members[data], dtype=np.int64))
            rows[:, at[name]] = np.diff(total[bounds]) / size
        start, end, upto = flat.find_words(data, bounds)
        words = np.diff(upto)
        length = end - start
        some = np.maximum(words, 1)
        rows[:, at["log_words"]] = np.log1p(words)
        rows[:, at["word_length"]] = np.diff(np.append(0, np.cumsum(length))[upto]) / some
        rows[:, at["short_words"]] = np.diff(np.append(0, np.cumsum(length <= 3))[upto]) / some
        newline = np.flatnonzero(data == 10)
        line_start = np.union1d(bounds[:-1], newline + 1)
        line_start = line_start[line_start < len(data)]
        line_end = np.append(line_start[1:], len(data))
        lines = flat.span_hashes(data, line_start, line_end)
        line_upto = np.searchsorted(line_start, bounds)
        rows[:, at["words_per_line"]] = np.log1p(words / np.maximum(np.diff(line_upto), 1))
        hashes = flat.span_hashes(data, start, end)
        for i in range(len(words)):
            a, b, c, d = upto[i], upto[i + 1], line_upto[i], line_upto[i + 1]
            if b > a:
                rows[i, at["distinct_words"]] = len(np.unique(hashes[a:b])) / (b - a)
                rows[i, at["longest_word"]] = np.log1p(length[a:b].max())
            if d > c:
                rows[i, at["distinct_lines"]] = len(np.unique(lines[c:d])) / (d - c)
    return out


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """Leaf values over one feature's bins, split where the loss falls most."""
    leaf = np.full(gradient.shape, gradient.sum() / (weight.sum() + 1.0))
    if not depth:
        return leaf
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g[:-1]**2 / (w[:-1] + 1.0) + (g[-1] - g[:-1])**2 / (w[-1] - w[:-1] + 1.0)
    gain[(w[:-1] < least) | (w[-1] - w[:-1] < least)] = 0
    if not len(gain) or gain.max() <= g[-1]**2 / (w[-1] + 1.0) + 1e-9:
        return leaf
    cut = int(gain.argmax()) + 1
    return np.concatenate([shallow_tree(gradient[part], weight[part], depth - 1, least) for part in (np.s_[:cut], np.s_[cut:])])


def quadrant_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values over the bins of two features: one cut through each, where the four leaves lower the loss most.

    Both cuts are chosen together, as an interaction may show in neither alone.
    """
    sums = [np.cumsum(np.cumsum(x, 0), 1) for x in (gradient, weight)]
    corners = [(s, s[:, -1:] - s, s[-1:] - s, s[-1, -1] - s[:, -1:] - s[-1:] + s) for s in sums]
    gain = sum(g**2 / (np.maximum(w, 0) + 1.0) for g, w in zip(*corners))
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    leaf = np.empty(gradient.shape)
    for part, g, w in zip((np.s_[:i + 1, :j + 1], np.s_[:i + 1, j + 1:], np.s_[i + 1:, :j + 1], np.s_[i + 1:, j + 1:]), *corners):
        leaf[part] = g[i, j] / (max(w[i, j], 0) + 1.0)
    return leaf


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; scores are probabilities of label 1."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, f], "right") for f, e in enumerate(self.edges)]

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.start)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(features: np.ndarray, labels: np.ndarray, bins: int = 48, cycles: int = 150, rate: float = 0.1,
                 n_pairs: int = 6, depth: int = 2) -> AdditiveModel:
    """Fit by cyclic boosting: all single features first, then the pairs that explain most of what is left.

    Without rows every score is 0.5; with one class only, scores stay near it.
    """
    edges = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(labels) else np.zeros(0)
             for f in range(features.shape[1])]
    rate_1 = (labels.sum() + 0.5) / (len(labels) + 1.0)
    model = AdditiveModel(edges, float(np.log(rate_1 / (1 - rate_1))), [np.zeros(len(e) + 1) for e in edges])
    if not len(labels):
        return model
    at = model.bins(features)
    total = np.full(len(labels), model.start)

    def add_tree(cells: np.ndarray, shape: tuple[int, ...], table: np.ndarray) -> None:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        gradient = np.bincount(cells, labels - p, size).reshape(shape)
        weight = np.bincount(cells, p * (1 - p), size).reshape(shape)
        step = rate * (quadrant_tree(gradient, weight) if len(shape) == 2 else shallow_tree(gradient, weight, depth))
        table += step
        total[:] += step.ravel()[cells]

    for _ in range(cycles):
        for table, cells in zip(model.tables, at):
            add_tree(cells, table.shape, table)

    grids = {}
    p = 1 / (1 + np.exp(-total))
    for i, j in combinations(range(len(edges)), 2):
        shape = (len(edges[i]) + 1, len(edges[j]) + 1)
        cells = at[i] * shape[1] + at[j]
        g, w = (np.bincount(cells, v, shape[0] * shape[1]).reshape(shape) for v in (labels - p, p * (1 - p)))
        tree = quadrant_tree(g, w)
        grids[i, j] = float((tree * g - tree**2 * w / 2).sum())
    for i, j in sorted(grids, key=grids.get, reverse=True)[:n_pairs]:
        model.pairs.append((i, j))
        model.pair_tables.append(np.zeros((len(edges[i]) + 1, len(edges[j]) + 1)))
    for _ in range(cycles // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            add_tree(at[i] * table.shape[1] + at[j], table.shape, table)
    return model


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            values = text_features(part.column("text"))
            bounds = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(bounds, values.ravel())],
                                             names=["doc_id", "features"])


def train_quality_model(documents: DataFrame, labels: DataFrame, train: Column | None = None, max_rows: int = MAX_ROWS) -> AdditiveModel:
    """Fit on the documents that ``labels`` (doc_id, quality) marks and ``train`` (over doc_id) admits.

    At most ``max_rows`` of them are fitted, chosen by a hash of the doc_id.
    NULL labels and labels without a document are left out.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    if train is not None:
        labels = labels.where(train)
    features = documents.select("doc_id", "text").mapInArrow(_features_of, "doc_id long, features array<double>")
    rows = (features.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "features").limit(max_rows)
            .select("features", F.col("quality").cast("double")).toPandas())
    matrix = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive(matrix, rows["quality"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, to every document.

    A NULL text is scored as an empty one. All columns stay; an input column
    named ``quality_score`` is replaced.
    """
    documents = documents.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "quality_score"])

    return documents.mapInArrow(run, T.StructType([*documents.schema.fields, T.StructField("quality_score", T.DoubleType())]))
