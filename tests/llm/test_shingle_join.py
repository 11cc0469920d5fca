"""The shingle join against a comparison of all pairs; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from levelcast.llm import shingle_join
from levelcast.llm.near_copies import overlap

TABLE = "doc_id long, text string, node long, area long, row string, label string"


def text(pick: random.Random, words: int) -> list[str]:
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    """Families of edited copies, texts that share a passage, short and odd ones."""
    pick, out = random.Random(5), []
    passage = text(pick, 60)
    for family, size in enumerate((150, 40, 12, 7, 700)):
        words = text(pick, size)
        for i in range(40 if size < 700 else 8):
            own = list(words)
            for _ in range(pick.randint(0, max(1, size // 12))):
                own[pick.randrange(size)] = f"edit{i}"
            out.append(" ".join(own[:size - pick.choice([0, 0, size // 8])]))
    out += [" ".join(text(pick, 15) + passage + text(pick, 15)) for _ in range(120)]
    out += ["", None, " \n", "one two", "One\ttwo", "one two three four five", "x", " ".join(text(pick, 20_000)),
            out[0].upper(), out[0] + "\n"]
    out = [(i, t, 1, 2, "r", None) for i, t in enumerate(out)]
    return out + [out[0], out[0], (None, out[1][1], 1, 2, "r", None), (None, None, 1, 2, None, None)]


def expected(rows, words):
    def shingles(value):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or {tuple(w)} - {()}

    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
            label = [label[i] if x == label[j] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    return sorted(((r[0], len(s), least[x]) for r, s, x in zip(rows, sets, label)), key=str)


@pytest.mark.parametrize("large", [shingle_join.LARGE, 20])
def test_join_equals_all_pairs(spark, rows, monkeypatch, large):
    monkeypatch.setattr(shingle_join, "LARGE", large)
    got = shingle_join.shingle_groups(spark.createDataFrame(rows, TABLE).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, 5)


def test_no_rows_and_no_words(spark):
    assert shingle_join.shingle_groups(spark.createDataFrame([], TABLE)).count() == 0
    blank = spark.createDataFrame([(1, " ", 1, 1, "", ""), (2, None, 1, 1, "", "")], TABLE)
    assert sorted(map(tuple, shingle_join.shingle_groups(blank).collect())) == [(1, 0, 1), (2, 0, 2)]


def test_close_sets_have_equal_parts_and_regions_find_them():
    """Whatever the sizes, each close pair shares a first part, and a second one among the further parts."""
    make, sets = np.random.default_rng(4), []
    for size in [*range(1, 40), *range(40, 1500, 61)]:
        base = np.unique(make.integers(0, 1 << 63, size, np.uint64))
        for _ in range(6):
            fresh = make.integers(0, 1 << 63, make.integers(0, size // 9 + 2), np.uint64)
            kept = make.permutation(base)[:max(1, size - int(make.integers(0, size // 9 + 2)))]
            sets.append(np.unique(np.concatenate([kept, fresh])))
    first, more = shingle_join.equal_parts(sets, 80)
    close = {(i, j) for i, j in itertools.combinations(range(len(sets)), 2)
             if abs(i - j) < 24 and overlap(sets[i], sets[j], 80)}
    assert len(close) > 300
    for i, j in close:
        assert set(first[i]) & set(first[j])
        every = set(first[i]) | set(more[i])
        assert len(every & (set(first[j]) | set(more[j]))) > 1
    bits, sizes = shingle_join.bit_rows(shingle_join.odd_bins(sets)), np.array([len(s) for s in sets])
    found = shingle_join.region_pairs(bits, sizes, np.arange(len(sets)), 0.2)
    assert close <= {tuple(p) for p in found.tolist()}
