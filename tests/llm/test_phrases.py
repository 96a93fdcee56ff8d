"""Phrases and their scores against plain counting of every run of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.llm import phrases
from claimflow.llm.phrases import _score, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    good = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in good.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    out = {}
    for p, a in good.items():
        if p not in inside:
            cuts = [(1000 * a * totals[p[0]] // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p))]
            score, k = min(cuts)
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), a, counts[p[:k]], counts[(p[0], *p[k:])], totals[p[0]], score))
    return sorted((lang, i, p[2].decode(), *p[3:]) for lang, found in out.items() for i, p in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(12)] + ["É", "é", "漢字", "THE", "the", "-"]
    fixed = ["in point of fact", "as good as gold", "the the the the the the", "w1 w2 w3 w4 w5 w6"]
    made = []
    for _ in range(400):
        text = "".join(draw.choice([draw.choice(words), draw.choice(fixed)]) + draw.choice([" ", " ", "\t ", ". ", "\n", ","]) for _ in range(draw.choice([1, 3, 60])))
        made.append((text, draw.choice(["en", "en", "de", None, ""])))
    return made + made[:20] * 3 + [(None, "en"), ("", "de"), (" .\n", None), ("in point of fact " * 30_000, "fr")]


@pytest.mark.parametrize("group, prefix, bits", [(1 << 20, 1 << 18, 26), (500, 60, 26), (3000, 10**9, 8)])
def test_same_phrases_as_plain_counting(spark, monkeypatch, rows, group, prefix, bits):
    monkeypatch.setattr(phrases, "GROUP", group)
    monkeypatch.setattr(phrases, "PREFIX", prefix)
    monkeypatch.setattr(phrases, "BITS", bits)
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'x' as word", "2 as hash")
    got = sorted(map(tuple, collocations(table, least=25, top=40).collect()))
    assert got == expected(rows, 25, 40) and len(got) > 50


def test_scores_beyond_64_bits(spark):
    a, n, left, right = 9_000_000_000_003, 9_999_999_999_999_999, 9_100_000_000_000, 9_200_000_000_007
    table = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert table.select(_score(*map(F.col, "anlr"))).head()[0] == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0
