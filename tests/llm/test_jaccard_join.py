"""Components agree with a comparison of every pair."""

import random

import numpy as np
import pytest

from claimflow.llm import jaccard_join
from claimflow.llm.jaccard_join import Region, similar_documents


def shingles(text, k=3):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lower) if w]
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def components(rows, words=3, alike=90):
    sets = [shingles(t, words) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= alike * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), key), key)
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def corpus(draw, families=25):
    words = ["w%d" % i for i in range(400)] + ["É", "é", "a.", " "]
    rows = []
    for _ in range(families):
        base = draw.choices(words, k=draw.choice([1, 2, 3, 5, 60, 200, 400]))
        for _ in range(draw.choice([1, 2, 6, 30])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 3, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((draw.randrange(10**9), draw.choice([" ", "\n", " \t"]).join(copy).replace("w1", draw.choice("wW") + "1")))
    return rows


@pytest.mark.parametrize("cut, words, alike", [(10**6, 3, 90), (2000, 3, 90), (10**6, 5, 80), (2000, 2, 35)])
def test_same_components_as_all_pairs(spark, texts, monkeypatch, cut, words, alike):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", cut)
    rows = corpus(random.Random(cut)) + [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "x y z " * 50_000)]
    got = similar_documents(texts(rows), words=words, alike=alike).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == components(rows, words, alike)


def test_region_with_nested_pivots():
    draw = np.random.default_rng(2)
    sets = []
    for _ in range(40):
        base = draw.choice(5000, 100, replace=False)
        sets += [np.unique(np.where(draw.random(100) < 0.03, draw.integers(0, 5000, 100), base)) for _ in range(12)]
    region = Region(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), 90)
    region.join(np.arange(len(sets)))
    held = [set(s.tolist()) for s in sets]
    for i, a in enumerate(held):
        for j in range(i):
            if 100 * len(a & held[j]) >= 90 * len(a | held[j]):
                assert region.group[i] == region.group[j]


def test_repeated_and_missing_keys(spark, texts):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None)]
    assert similar_documents(texts(rows)).count() == 4
    assert similar_documents(texts(rows[:0])).count() == 0
