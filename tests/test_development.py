"""A development triangle worked out by hand."""

import datetime as dt

from claimflow.plans.development import development_steps, development_triangle
from tests.fixtures import claim, claims_frame


def test_triangle_by_hand(spark):
    q = lambda n, day=1: dt.datetime(2023 + n // 4, n % 4 * 3 + 1, day)
    rows = [
        # Quarter 0: 100 at first, 40 more a quarter later, and a correction from 100 to 60 in quarter 2.
        claim("A", q(0), 100, "Motor", loaded=q(0, 5)),
        claim("A", q(0), 60, "Motor", loaded=q(2, 5)),
        claim("B", q(0), 40, "Motor", loaded=q(1, 5)),
        # Quarter 1: 200, corrected twice within quarter 2, the last time without an amount.
        claim("C", q(1), 200, "Motor", loaded=q(1, 5)),
        claim("C", q(1), 900, "Motor", loaded=q(2, 5)),
        claim("C", q(1), None, "Motor", loaded=q(2, 6)),
        claim("D", q(1), 110, "Motor", loaded=q(2, 5)),
        # Quarter 2: 50.
        claim("E", q(2), 50, "Motor", loaded=q(2, 7)),
        claim("E", q(2), 50, "Motor", loaded=q(2, 7)),
        # Nothing to grow from.  The second claim loses its time and with it its place.
        claim("F", q(1), 0, "Pet", loaded=q(1, 5)),
        claim("G", q(1), 70, "Pet", loaded=q(2, 5)),
        claim("H", q(2), 5, "Pet", loaded=q(2, 5)),
        claim("H", None, 5, "Pet", loaded=q(2, 6)),
        claim("I", q(3), 5, "Pet", loaded=q(2, 6)),
    ]
    last = 2023 * 4 + 2
    got = development_triangle(development_steps(claims_frame(spark, rows)), last).collect()
    start = lambda n: q(n).date()
    growth = (140 + 110) / (100 + 200)
    want = [
        ("Motor", start(0), 0, 100.0, 0), ("Motor", start(0), 1, 140.0, 0), ("Motor", start(0), 2, 100.0, 0),
        ("Motor", start(1), 0, 200.0, 0), ("Motor", start(1), 1, 110.0, 0), ("Motor", start(1), 2, 110.0 * (100 / 140), 1),
        ("Motor", start(2), 0, 50.0, 0), ("Motor", start(2), 1, 50.0 * growth, 1), ("Motor", start(2), 2, 50.0 * growth * (100 / 140), 1),
        ("Pet", start(1), 0, 0.0, 0), ("Pet", start(1), 1, 70.0, 0), ("Pet", start(2), 0, 0.0, 0), ("Pet", start(2), 1, None, 1),
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert development_triangle(development_steps(claims_frame(spark, [])), 0).count() == 0
