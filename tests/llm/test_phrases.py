"""Phrases against a plain count; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from levelcast.llm.phrases import IN_PART, KeyFilter, collocations, count_longer, longer_relation

TABLE = "doc_id long, text string, lang string, key string, n string, words string, phrase string"


def counted(rows, least, top):
    """The expected phrases, by counting every run of words in Python."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    often = {p: n for p, n in counts.items() if n >= least}
    covered = set()
    for (lang, *words), n in often.items():
        covered |= {part for k in range(2, len(words)) for i in range(len(words) - k + 1)
                    if 100 * n >= 80 * often[part := (lang, *words[i:i + k])]}
    out = []
    for lang in totals:
        found = []
        for phrase, a in often.items():
            if phrase[0] == lang and len(phrase) > 2 and phrase not in covered:
                cuts = [(2_000_000 * a // (often[phrase[:k]] + often[(lang, *phrase[k:])]), k)
                        for k in range(2, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase[1:]).encode(), often[phrase[:k]], often[(lang, *phrase[k:])]))
        for rank, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_a_plain_count(spark, top):
    pick = random.Random(3)
    words = ["a", "B", "b", "the", "é", "it's", "x-y", "ß", "　", "und", "\x1f"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "?!", "\x0b"]
    rows = [(i, "".join(w + g for w, g in zip(pick.choices(words, k=60), pick.choices(gaps, k=60))),
             pick.choice(["en", "en", "de", None]), "k", "n", None, "p") for i in range(120)]
    rows += [(1, None, "en", *"abcd"), (None, "", None, *"abcd"), (3, " \n.", "xx", *"abcd"), rows[0], rows[0],
             (5, "the the the the " * 5000, "en", *"abcd"), (5, "far too rare", "fr", *"abcd")]
    got = collocations(spark.createDataFrame(rows, TABLE).repartition(5), top=top)
    assert sorted(tuple(r) for r in got.collect()) == counted(rows, 30, top)


def test_no_words_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], TABLE)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, *"abcd")], TABLE)).count() == 0


def test_a_phrase_is_named_by_one_part_of_the_texts(spark):
    relation = spark.createDataFrame([([5, 7], part) for part in range(40)], "keys array<long>, part int").repartition(8)
    grown = count_longer(relation, 30)
    found = longer_relation(relation, KeyFilter(grown), KeyFilter(grown.select(F.expr(IN_PART).alias("key"))))
    assert [tuple(r) for r in found.select(F.explode(F.arrays_zip("first", "last")).alias("p")).select("p.*").collect()] == [
        (5, 7)]
