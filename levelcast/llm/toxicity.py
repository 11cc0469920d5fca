"""Toxicity scores from a string-kernel support vector machine.

The kernel compares words by the three-letter subsequences they share, each
weighted down by the gaps it spans. So an insult is still recognised with
letters put in, left out or spelled apart, or with another ending. A document
is described by how close its words come to each of a few hundred *landmark*
words (the Nyström approximation of the kernel), and a linear support vector
machine on that description separates toxic from clean documents.

Fitting uses a bounded number of labelled rows; scoring reads whole texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.common import mix64, returning_memory, text_blocks
from levelcast.sources.tables import read_table

DECAY = 0.6          # weight of a subsequence per letter of gap
SPAN = 5             # letters that a subsequence may stretch over
CELLS = 2048         # hashed subsequences
LEAST = 0.42         # similarity below which a word does not count
WORDS_KEPT = 500_000

_SHAPES = [(j, k, DECAY ** (k - 2)) for k in range(2, SPAN) for j in range(1, k)]


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cells and weights of the subsequences of ``words``, for each length of word.

    Yields (positions of the words, cells, weights), one row of cells per word;
    the weights have length 1 as a vector. A word is padded, so short words and endings count.
    """
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        letters = np.frombuffer("".join("^" + words[i] + "$" for i in at).encode("utf-32-le"),
                                np.uint32).reshape(len(at), n + 2).astype(np.uint64)
        parts = [(letters[:, :-k] * np.uint64(1 << 42) + letters[:, j:j - k] * np.uint64(1 << 21)
                  + letters[:, k:], weight) for j, k, weight in _SHAPES if k < n + 2]
        if not parts:
            continue
        cells = (mix64(np.concatenate([p for p, _ in parts], 1)) % np.uint64(CELLS)).astype(np.int32)
        weights = np.concatenate([np.full(p.shape[1], w, np.float32) for p, w in parts])
        yield at, cells, weights / np.sqrt((weights ** 2).sum())


def kernel_rows(words: list[str]) -> np.ndarray:
    """One row per word; products of rows are the kernel's values."""
    out = np.zeros((len(words), CELLS), np.float32)
    for at, cells, weights in subsequences(words):
        np.add.at(out, (at[:, None], cells), weights)
    return out


def spelled_apart(words: list[str]) -> list[str]:
    """Words made of three or more single letters in a row, as in ``s t u p i d``."""
    runs = (list(g) for one, g in itertools.groupby(words, lambda w: len(w) == 1) if one)
    return ["".join(r) for r in runs if len(r) > 2]


@dataclass
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray      # of the similarity to each landmark
    offset: float
    slope: float             # turns margins into probabilities
    shift: float

    def probability(self, near: np.ndarray) -> np.ndarray:
        margin = near @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


class WordSimilarity:
    """Looks up how near each word comes to the landmarks; far words count as 0."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = np.ascontiguousarray(kernel_rows(landmarks).T)
        self.ceiling = self.landmarks.max(1) if landmarks else np.zeros(CELLS, np.float32)
        self.known: dict[str, np.ndarray | None] = {}

    def _learn(self, words: list[str]) -> None:
        self.known.update(dict.fromkeys(words))
        for at, cells, weights in subsequences(words):
            # No landmark can be nearer than this sum, so many words stop here.
            close = np.flatnonzero(self.ceiling[cells] @ weights >= LEAST)
            for some in np.array_split(close, len(close) // 500 + 1):
                near = np.einsum("wcl,c->wl", self.landmarks[cells[some]], weights, optimize=True)
                near[near < LEAST] = 0
                for i in np.flatnonzero(near.any(1)):
                    self.known[words[at[some[i]]]] = near[i].copy()

    def shrink(self) -> None:
        """Keep the words that were met first, which most texts share."""
        self.known = dict(itertools.islice(self.known.items(), WORDS_KEPT // 8))

    def documents(self, texts: list[str]) -> np.ndarray:
        """Per text the highest similarity of any of its words to each landmark."""
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        words = []
        for text in texts:
            found = text.lower().split()
            words.append({*found, *spelled_apart(found)})
        new = set().union(*words).difference(self.known) if words else set()
        if new:
            self._learn(sorted(new))
        out = np.zeros((len(texts), self.landmarks.shape[1]), np.float32)
        look_up = self.known.__getitem__
        for row, own in zip(out, words):
            for near in filter(lambda x: x is not None, map(look_up, own)):
                np.maximum(row, near, out=row)
        return out


def choose_landmarks(texts: list[str], toxic: np.ndarray, count: int) -> list[str]:
    """Words whose like is found in many toxic texts and few clean ones."""
    found: dict[str, list[int]] = {}
    for number, text in enumerate(texts):
        for word in set(text.lower().split()):
            if len(word) > 2:
                found.setdefault(word, []).append(number)
    words = sorted(found, key=lambda w: (-toxic[found[w]].sum(), w))
    share = np.array([[(~toxic[found[w]]).sum(), toxic[found[w]].sum()] for w in words],
                     float).reshape(-1, 2) / [(~toxic).sum(), toxic.sum()]
    # A word about as common in clean texts cannot be what makes a text toxic.
    typical = np.flatnonzero(share[:, 1] > 4 * share[:, 0])[:4000]
    # Clean words stand in for all of theirs by an evenly spread part of them.
    clean = np.flatnonzero(share[:, 0] > 0)
    clean = clean[::len(clean) // 8000 + 1]
    rows, parts = kernel_rows([words[i] for i in typical]), []
    for others, texts_of in ((typical, toxic), (clean, ~toxic)):
        column = np.cumsum(texts_of) - 1
        holds = np.zeros((len(others), texts_of.sum()), np.float32)
        for row, i in zip(holds, others):
            row[[column[t] for t in found[words[i]] if texts_of[t]]] = 1
        theirs = kernel_rows([words[i] for i in others]).T
        # A few candidates at a time, so the similarities take little memory.
        parts.append(np.concatenate([
            ((some @ theirs > 0.5).astype(np.float32) @ holds > 0).mean(1)
            for some in np.array_split(rows, len(rows) // 250 + 1)]))
    score = (parts[0] - parts[1]) / np.sqrt(parts[1] + 1 / len(texts))
    return [words[typical[i]] for i in np.argsort(-score, kind="stable")[:count] if score[i] > 0]


def fit_svm(rows: np.ndarray, toxic: np.ndarray, penalty: float = 1e-2,
            steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss.

    Both classes weigh the same. Solved by accelerated gradient descent.
    """
    x = np.column_stack([rows, np.ones(len(rows))]).astype(np.float64)
    y = np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_toxicity(texts: list[str], toxic: np.ndarray, base_rate: float,
                 landmarks: int = 256) -> ToxicityModel:
    """Fit on labelled texts; ``base_rate`` is the share of toxic texts to expect."""
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        level = float(np.clip(base_rate, 0.01, 0.99))
        return ToxicityModel([], np.zeros(0), 0.0, 1.0, float(np.log(level / (1 - level))))
    words = choose_landmarks(texts, toxic, landmarks)
    if not words:
        return fit_toxicity(texts, np.zeros(len(texts), bool), base_rate)
    near = WordSimilarity(words).documents(texts)
    # Nyström: similarities to the landmarks, made independent of each other.
    rows = kernel_rows(words)
    values, vectors = np.linalg.eigh((rows @ rows.T).astype(np.float64) + 1e-3 * np.eye(len(words)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    weights, offset = fit_svm(near @ whiten, toxic)
    model = ToxicityModel(words, whiten @ weights, offset, 1.0, 0.0)
    margin = near @ model.weights + offset
    # Platt scaling with the expected share of toxic texts, by Newton steps.
    share = np.where(toxic, base_rate / toxic.sum(), (1 - base_rate) / (~toxic).sum())
    smooth = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x, line = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (share * (p - smooth)) + 1e-4 * line
        line = line - 0.5 * np.linalg.solve(x.T @ (x * (share * p * (1 - p))[:, None]) + 1e-4 * np.eye(2), slope)
    model.slope, model.shift = float(max(line[0], 1e-3)), float(line[1])
    return model


def held_out(doc_id):
    """Documents whose labels are never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_table(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1000) -> ToxicityModel:
    """Fit on up to ``rows_per_class`` toxic and as many clean labelled documents.

    The rows are those with the smallest hash of doc_id, so a fit is repeatable.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
    return fit_toxicity([r["text"] for r in rows], np.array([r["toxic"] == 1 for r in rows], bool),
                        counts.get(1, 0) / max(1, sum(counts.values())))


_SIMILARITY: dict[tuple, WordSimilarity] = {}


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` as a struct ``doc`` of all its columns, and the ``score`` of its text."""
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tuple(model.landmarks)
        if key not in _SIMILARITY:
            _SIMILARITY.clear()
            _SIMILARITY[key] = WordSimilarity(model.landmarks)
        for block in text_blocks(batches, limit=2 << 20):
            near = _SIMILARITY[key].documents(block.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.array(model.probability(near).astype(np.float64))],
                names=["doc", "score"])
        _SIMILARITY[key].shrink()

    rows = docs.select(F.struct("*").alias("doc"), "text")
    return rows.mapInArrow(run, f"doc {dict(rows.dtypes)['doc']}, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id and ``score`` from 0 to 1.

    Null texts count as empty and get the score of a text without known words.
    Rows that repeat are scored each; other columns are ignored.
    """
    return with_scores(docs.select("doc_id", "text"), model).select("doc.doc_id", "score")


def drop_toxic(docs: DataFrame, known: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without texts that score ``least`` or more, all columns kept.

    The model is fitted on the labelled documents among ``known``.
    """
    return with_scores(docs, fit_on_table(known, labels)).where(F.col("score") < least).select("doc.*")


def toxicity_table(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels not held out."""
    docs = read_table(spark, base, "documents")
    model = fit_on_table(docs, read_table(spark, base, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
