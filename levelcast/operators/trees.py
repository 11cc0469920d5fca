"""Scoring with a tree ensemble by sets of leaves.

Where a value lies among its feature's thresholds decides every split on that
feature at once. So each feature has a table: per interval between thresholds,
and for a missing value, the leaves that its splits leave open, as bits. The
sets of all features have exactly one leaf of each tree in common, and the
margins of these leaves are summed and turned into probabilities by softmax
(boosted margins) or by averaging (forests).

Ensembles of every size are scored by the same tables and give the same results.
Small ones run as built-in functions, without a Python worker. From
``NUMPY_WORDS`` words of leaves on, looking the tables up with NumPy over Arrow
batches is faster (five times for 40 trees of depth 8).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.functions.lookup import constant, values_before
from levelcast.sources.bundles import BY_COMMODITY, Bundle, BundleError, Node

PROBA = "_proba"
POSITION = "_position"

WORD_BITS = 63      # leaves in a 64-bit word; the sign stays free
SLOTS = 65          # rows of the margin table per word; the last is for words without an open leaf
DEEPEST = 64
NUMPY_WORDS = 16


@dataclass(frozen=True)
class LeafSets:
    """The tables of an ensemble.

    ``thresholds`` has the sorted thresholds of each feature that is split on,
    ``open_leaves`` a row of words for each interval between them and a last one
    for missing values. ``margins`` has ``SLOTS`` rows for each word.
    """

    thresholds: dict[str, np.ndarray]
    open_leaves: dict[str, np.ndarray]
    margins: np.ndarray
    less_equal: bool
    softmax: bool

    def probabilities(self, inputs: dict[str, np.ndarray], n: int) -> np.ndarray:
        """Class probabilities of ``n`` rows; ``inputs`` holds each feature's values, NaN if missing."""
        words = np.full((n, len(self.margins) // SLOTS), -1 if self.thresholds else 1, np.int64)
        for name, thresholds in self.thresholds.items():
            row = np.searchsorted(thresholds, inputs[name], "left" if self.less_equal else "right")
            words &= self.open_leaves[name][np.where(np.isnan(inputs[name]), len(thresholds) + 1, row)]
        places = np.where(words == 0, SLOTS - 1, np.frexp(words.astype("float64"))[1] - 1)
        margins = np.zeros((n, self.margins.shape[1]))
        for i in range(words.shape[1]):
            margins += self.margins[i * SLOTS + places[:, i]]
        if self.softmax:
            margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return margins / margins.sum(axis=1, keepdims=True)


def _leaves_and_splits(nodes: dict[int, Node]) -> tuple[list[tuple], list[tuple]]:
    """The leaves from left to right, and (node, first leaf, first leaf on the right, end) of each split."""
    leaves, splits = [], []

    def visit(node_id: int, depth: int) -> None:
        if depth > DEEPEST:
            raise BundleError(f"tree deeper than {DEEPEST} levels")
        node = nodes[node_id]
        if node.leaf is not None:
            leaves.append(node.leaf)
            return
        start = len(leaves)
        visit(node.left, depth + 1)
        middle = len(leaves)
        visit(node.right, depth + 1)
        splits.append((node, start, middle, len(leaves)))

    visit(0, 0)
    return leaves, splits


def leaf_sets(bundle: Bundle) -> LeafSets:
    """Turn the trees of ``bundle`` into tables; a NULL threshold sends every known value right."""
    if bundle.split_rule not in ("lt", "le"):
        raise BundleError(f"unknown split rule {bundle.split_rule!r}")
    if bundle.combine not in ("softmax", "mean"):
        raise BundleError(f"unknown combine rule {bundle.combine!r}")
    trees = [_leaves_and_splits(bundle.trees[t]) for t in sorted(bundle.trees)]
    values: dict[str, set] = {}
    for _, splits in trees:
        for node, *_ in splits:
            values.setdefault(node.feature, set()).update({node.threshold} - {None})
    thresholds = {f: np.array(sorted(values[f]), "float64") for f in sorted(values)}
    first_words = np.cumsum([0, *(-(-len(leaves) // WORD_BITS) for leaves, _ in trees)])
    margins = np.zeros((first_words[-1] * SLOTS, len(bundle.class_ids)))
    every = np.zeros(first_words[-1], np.int64)
    for (leaves, _), word in zip(trees, first_words):
        for i, leaf in enumerate(leaves):
            margins[(word + i // WORD_BITS) * SLOTS + i % WORD_BITS] = leaf
            every[word + i // WORD_BITS] |= 1 << i % WORD_BITS
    open_leaves = {f: np.tile(every, (len(t) + 2, 1)) for f, t in thresholds.items()}

    def close(rows: np.ndarray, word: int, start: int, end: int) -> None:
        for at in range(start // WORD_BITS, (end - 1) // WORD_BITS + 1):
            low, high = max(start - at * WORD_BITS, 0), min(end - at * WORD_BITS, WORD_BITS)
            rows[:, word + at] &= ~((1 << high) - (1 << low))

    for (_, splits), word in zip(trees, first_words):
        for node, start, middle, end in splits:
            table, known = open_leaves[node.feature], len(thresholds[node.feature]) + 1
            left = 0 if node.threshold is None else 1 + int(
                np.searchsorted(thresholds[node.feature], node.threshold))
            close(table[:left], word, middle, end)
            close(table[left:known], word, start, middle)
            close(table[known:], word, *((middle, end) if node.missing_left else (start, middle)))
    return LeafSets(thresholds, open_leaves, margins, bundle.split_rule == "le", bundle.combine == "softmax")


def _interval(x: Column, thresholds: np.ndarray, less_equal: bool) -> Column:
    """The row of ``x`` in its feature's table."""
    known = values_before(constant(thresholds.tolist(), "array<double>"), len(thresholds), x, equal=not less_equal)
    return F.when(x.isNull(), F.lit(len(thresholds) + 1)).otherwise(known)


def with_relative_prices(df: DataFrame, bundle: Bundle, feature: callable) -> DataFrame:
    """Add ``_rel_<feature>``: each price standardised within its commodity.

    NULL when the price is NULL or the commodity unknown. Fitting and scoring
    both take the column from here, so they see the same numbers.
    """
    code = feature("komoditas").cast("int")
    cols = {}
    for name in bundle.price_scales:
        factor, shift = (F.get(F.array(*map(F.lit, terms)), code) for terms in bundle.relative_terms(name))
        cols[f"_rel_{name}"] = feature(name) * factor + shift
    return df.withColumns(cols) if cols else df


def with_probabilities(df: DataFrame, bundle: Bundle, feature: callable,
                       out: str = PROBA) -> DataFrame:
    """Add ``out``: one probability per class, in class_ids order.

    ``feature(name)`` returns the model input column for a feature name. A NULL
    or NaN input follows the missing side of each split.
    """
    df = with_relative_prices(df, bundle, feature)
    relative = {name + BY_COMMODITY: f"_rel_{name}" for name in bundle.price_scales}
    sets = leaf_sets(bundle)
    inputs = {f: F.nanvl((F.col(relative[f]) if f in relative else feature(f)).cast("double"), F.lit(None))
              for f in sets.thresholds}
    if inputs and len(sets.margins) // SLOTS >= NUMPY_WORDS:
        df = df.withColumn(out, _numpy_probabilities(sets)(*inputs.values()))
    else:
        df = _built_in_probabilities(df, sets, inputs, out)
    return df.drop(*relative.values())


def _numpy_probabilities(sets: LeafSets):
    @F.pandas_udf("array<double>")
    def probabilities(*columns: pd.Series) -> pd.Series:
        values = [c.to_numpy("float64", na_value=np.nan) for c in columns]
        return pd.Series(list(sets.probabilities(dict(zip(sets.thresholds, values)), len(columns[0]))))

    return probabilities


def _built_in_probabilities(df: DataFrame, sets: LeafSets, inputs: dict[str, Column], out: str) -> DataFrame:
    rows = {f"_row_{i}": _interval(x, sets.thresholds[f], sets.less_equal) for i, (f, x) in enumerate(inputs.items())}
    df = df.withColumns(rows) if rows else df
    words = [F.get(constant(table.tolist(), "array<array<bigint>>"), F.col(row))
             for row, table in zip(rows, sets.open_leaves.values())]
    # Without a split every tree is a single leaf, the first of its word.
    common = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseAND(y)), words) if words else (
        constant([1] * (len(sets.margins) // SLOTS), "array<bigint>"))
    # A word has one bit or none: bit_count(word - 1) is the bit's place, or 64.
    df = df.withColumn("_leaves", F.transform(common, lambda word, i: i * SLOTS + F.bit_count(word - 1)))

    def margin(c: int) -> Column:
        values = constant(sets.margins[:, c].tolist(), "array<double>")
        return F.aggregate("_leaves", F.lit(0.0), lambda total, leaf: total + F.get(values, leaf))

    k = sets.margins.shape[1]
    df = df.withColumns({f"_margin_{c}": margin(c) for c in range(k)})
    m = [F.col(f"_margin_{c}") for c in range(k)]
    if sets.softmax:
        top = F.greatest(*m) if k > 1 else m[0]
        df = df.withColumns({f"_margin_{c}": F.exp(x - top) for c, x in enumerate(m)})
    total = reduce(add, m)
    return df.withColumn(out, F.array(*[x / total for x in m])).drop(
        *rows, "_leaves", *(f"_margin_{c}" for c in range(k)))


class BundleTreeModel:
    """A bundle's trees behind the ``predict_proba`` / ``predict`` /
    ``classes_`` interface of common Python classifiers; the default model of
    :func:`levelcast.operators.custom.score_with_model`. NaN is missing."""

    def __init__(self, bundle: Bundle, features: list[str]):
        self.features = list(features)
        self.classes_ = np.array(bundle.class_ids)
        self._relative = {f: [np.array([*terms, None], "float64") for terms in bundle.relative_terms(f)]
                          for f in bundle.price_scales}
        self._names = self.features + [f + BY_COMMODITY for f in self._relative]
        self._sets = leaf_sets(bundle)

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        """``x`` with the prices relative to each row's commodity as further columns."""
        columns = [np.asarray(x, dtype="float64")]
        for name, (factor, shift) in self._relative.items():
            code = columns[0][:, self.features.index("komoditas")]
            # The last entry, a missing value, stands for unknown commodities.
            code = np.where((code >= 0) & (code < len(factor)), code, len(factor) - 1).astype(int)
            price = columns[0][:, self.features.index(name)]
            columns.append((price * factor[code] + shift[code])[:, None])
        return np.hstack(columns)

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        return self._sets.probabilities(dict(zip(self._names, self._inputs(x).T)), len(x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.classes_[np.argmax(self.predict_proba(x), axis=1)]


def argmax_position(proba: Column | str = PROBA) -> Column:
    """1-based position of the largest probability; the earliest wins ties."""
    p = F.col(proba) if isinstance(proba, str) else proba
    return F.array_position(p, F.array_max(p)).cast("int")


def class_id_at(bundle: Bundle, position: Column) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in bundle.class_ids]), position)


def label_at(bundle: Bundle, position: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in bundle.class_labels()]), position)


def probability_columns(bundle: Bundle, proba: str = PROBA) -> dict[str, Column]:
    """``proba_<label>`` per class, in class_ids order."""
    return {f"proba_{label}": F.col(proba)[i]
            for i, label in enumerate(bundle.class_labels())}


def probability_map(bundle: Bundle, proba: str = PROBA) -> Column:
    """label -> probability; keys are exactly the labels of class_ids."""
    return F.map_from_arrays(F.array(*[F.lit(x) for x in bundle.class_labels()]),
                             F.col(proba))


def ranked_probabilities(bundle: Bundle, proba: str = PROBA) -> Column:
    """Array of (rank, Level, Prob) structs, highest probability first; equal
    probabilities keep class_ids order. Exploding it needs no shuffle."""
    labels = bundle.class_labels()
    items = F.array(*[F.struct((-F.col(proba)[i]).alias("neg"), F.lit(i).alias("i"),
                               F.lit(lbl).alias("Level"), F.col(proba)[i].alias("Prob"))
                      for i, lbl in enumerate(labels)])
    return F.array_sort(items)


def score(df: DataFrame, bundle: Bundle, feature: callable) -> DataFrame:
    """Add ``_proba``, ``_position``, ``prediksi`` and ``proba_<label>``.

    ``prediksi`` is the most probable label, the earlier class winning ties.
    """
    df = with_probabilities(df, bundle, feature)
    df = df.withColumn(POSITION, argmax_position(PROBA))
    cols = {"prediksi": label_at(bundle, F.col(POSITION))}
    cols.update(probability_columns(bundle))
    return df.withColumns(cols)
