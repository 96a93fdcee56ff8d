"""The same people are found as by comparing every two claims."""

import datetime as dt
import random
import unicodedata
from collections import Counter

from claimflow.plans.customer_identity import near_names, resolve_identities
from tests.fixtures import claim, claims_frame

WHEN = dt.datetime(2024, 1, 1)


def near(a, b):
    """Whether at most one character was inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def cleaned(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.combining(c))
    return " ".join(plain.lower().split())


def people(rows):
    person = {c: c for c, _, _ in rows if c is not None}
    known = [(c, p, cleaned(n)) for c, p, n in rows if c is not None and p is not None and cleaned(n)]
    for c, p, n in known:
        for d, q, m in known:
            if p == q and near(n, m) and person[c] != person[d]:
                least, other = sorted((person[c], person[d]))
                person = {k: least if v == other else v for k, v in person.items()}
    claims = Counter(person[c] for c, _, _ in rows if c is not None)
    customers = Counter(person.values())
    return {(c, p, customers[p], claims[p]) for c, p in person.items()}


def resolved(spark, rows):
    table = claims_frame(spark, [claim(f"T{i}", WHEN, 1, CUSTOMER_ID=c, POSTAL_CODE=p, CUSTOMER_NAME=n) for i, (c, p, n) in enumerate(rows)])
    return {tuple(r) for r in resolve_identities(table).collect()}


def test_same_people_as_comparing_every_two_claims(spark):
    draw = random.Random(5)
    # Short made-up names over few letters, so that many are near one another.
    name = lambda: draw.choice([None, " ", *("".join(draw.choices("aAá b", k=draw.randrange(1, 9))) for _ in range(12))])
    rows = [(draw.choice([None, *(f"C{i}" for i in range(70))]), draw.choice([None, *(str(i) for i in range(9))]), name()) for _ in range(110)]
    assert resolved(spark, rows) == people(rows)


def test_names_two_changes_apart(spark):
    rows = [("A", "1", "Zoë  Quill"), ("B", "1", " zoe quil"), ("C", "1", "zeo quill"), ("D", "2", "zoe quill"), ("E", "1", "zoe qui"), ("F", "1", None), ("B", None, "x")]
    # C swaps two letters, D lives elsewhere, and E is near B only.
    assert resolved(spark, rows) == {("A", "A", 3, 4), ("B", "A", 3, 4), ("E", "A", 3, 4), ("C", "C", 1, 1), ("D", "D", 1, 1), ("F", "F", 1, 1)}
    assert resolved(spark, [(None, "1", "a")]) == set()


def test_names_without_a_character_are_not_broadcast(spark, capsys):
    near_names(spark.createDataFrame([("1", "ann", "a"), ("1", "an", "b")], "POSTAL_CODE string, NAME string, NODE string")).explain()
    assert "Broadcast" not in capsys.readouterr().out
