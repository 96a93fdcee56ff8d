"""Fingerprints and groups agree with plain loops over built rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from claimflow.llm import simhash
from claimflow.llm.simhash import Ring, close_fingerprints, near_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    spans = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, different=4):
    """Least position of each connected group, by comparing every pair."""
    root = list(range(len(marks)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= different:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(marks))]


def test_same_groups_as_all_pairs(spark, texts):
    draw = random.Random(3)
    words = ["w%d" % i for i in range(300)] + ["É", "é", "漢字", "a."]
    rows = []
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([1, 3, 4, 5, 80, 400]))
        for _ in range(draw.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((draw.randrange(10**9), draw.choice([" ", "\n", " \t"]).join(copy).replace("w1", draw.choice("wW") + "1")))
    rows += [(-1, None), (-2, ""), (-3, " \r\n"), (4, "one"), (4, "ONE"), (6, " x y z " * 40_000)]
    draw.shuffle(rows)
    marks = [fingerprint(t) for _, t in rows]
    least = {}
    for (key, _), group in zip(rows, groups(marks)):
        least[group] = min(key, least.get(group, key))
    want = sorted((key, f"{m:016x}", least[g]) for (key, _), m, g in zip(rows, marks, groups(marks)))
    assert sorted(map(tuple, near_copies(texts(rows)).collect())) == want


@pytest.mark.parametrize("part, different", [(20_000, 4), (50, 4), (20_000, 2), (20_000, 7)])
def test_crowds_and_chains_of_fingerprints(spark, monkeypatch, part, different):
    monkeypatch.setattr(simhash, "PART", part)
    draw = random.Random(part + different)
    marks = {0, 2**64 - 1}
    for _ in range(12):
        one = draw.getrandbits(64)
        for _ in range(60):
            marks.add(one)
            for _ in range(draw.choice([1, 2, different, different + 1])):
                one ^= 1 << draw.randrange(64)
    marks = sorted(marks)
    table = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint long")
    at = {int(np.uint64(m).astype(np.int64)): i for i, m in enumerate(marks)}
    root = list(range(len(marks)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for u, v in close_fingerprints(table, different).collect():
        assert (marks[at[u]] ^ marks[at[v]]).bit_count() <= different
        a, b = sorted((find(at[u]), find(at[v])))
        root[b] = a
    assert [find(i) for i in range(len(marks))] == groups(marks, different)


def test_ring_covers_all_bits():
    for different in range(1, 12):
        ring = Ring(different)
        assert sum(ring.widths) == 64 and len(ring.widths) == different + 1


def test_missing_keys_and_no_documents(spark, texts):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (None, "some other words that stand alone here")]
    got = sorted(((r.doc_id, r.component_id) for r in near_copies(texts(rows)).collect()), key=str)
    assert got == [(7, 7), (None, 7), (None, None)]
    assert near_copies(texts([])).count() == 0
