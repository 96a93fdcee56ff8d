"""Case files show nothing that came after the case was opened, and busy agents are spread over tasks."""

import datetime as dt
import random

from pyspark.sql import functions as F

from claimflow.operators.instants import totals_by_then
from claimflow.plans.case_file import case_files
from tests.fixtures import claim, claims_frame

CASES = "CASE_ID bigint, TRANSACTION_ID string, OPENED_AT timestamp, CLOSED_AT timestamp, OUTCOME string"
AGENTS = "AGENT_ID string, AGENT_NAME string, LOADED_AT timestamp"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_no_hindsight(spark):
    known = [
        claim("A", day(1), 10, loaded=day(2), CUSTOMER_ID="C", AGENT_ID="G"),
        claim("A", day(1), 20, loaded=day(5), CUSTOMER_ID="C", AGENT_ID="G"),
        claim("B", day(1), 30, loaded=day(3), CUSTOMER_ID="C", AGENT_ID="G"),
        claim("B", day(1), 30, loaded=day(3), CUSTOMER_ID="C", AGENT_ID="G"),
        claim("N", day(1), 40, loaded=day(1), CUSTOMER_ID=None, AGENT_ID=None),
    ]
    cases = [(1, "B", day(3), day(4), "FRAUD"), (2, "A", day(5), None, None), (3, "N", day(5), None, None), (4, "A", day(1), day(5), "NOT_FRAUD"), (5, "B", day(4), day(4), "FRAUD")]
    agents = [("G", "Old Name", day(0)), ("G", "New Name", day(5))]
    # All of this was loaded, opened or closed after day 5.
    later = [claim("A", day(1), 99, loaded=day(6), CUSTOMER_ID="X"), claim("D", day(1), 1, loaded=day(6), CUSTOMER_ID="C", AGENT_ID="G")]
    later_cases = [(6, "A", day(6), day(6), "FRAUD"), (7, "B", day(2), day(9), "FRAUD")]

    def files(claims, cases, agents):
        found = case_files(spark.createDataFrame(cases, CASES), claims_frame(spark, claims), spark.createDataFrame(agents, AGENTS))
        return {r.CASE_ID: tuple(r)[3:] for r in found.collect()}

    want = {
        1: (30, "A", "C", "G", "Old Name", 1, 0, 0),
        2: (20, "A", "C", "G", "New Name", 1, 2, 2),
        3: (40, "A", None, None, None, 0, 0, 0),
        4: (None, None, None, None, None, 0, 0, 0),
        5: (30, "A", "C", "G", "Old Name", 1, 1, 1),
    }
    assert files(known, cases, agents) == want
    after = files(known + later, cases + later_cases, agents + [("G", "Newest", day(6))])
    assert {k: after[k] for k in want} == want


def test_totals_of_a_busy_key(spark):
    draw = random.Random(4)
    at = lambda: day(draw.randrange(900)) + dt.timedelta(seconds=draw.choice([0, 0, 7]))
    events = [(draw.choice(["busy", "busy", "busy", "b", None]), draw.choice([at(), at(), None]), draw.randrange(9)) for _ in range(3000)]
    asked = [(i, draw.choice(["busy", "b", "none", None]), draw.choice([at(), at(), None])) for i in range(500)]
    got = totals_by_then(
        spark.createDataFrame(asked, "id long, k string, t timestamp"), spark.createDataFrame(events, "k string, e timestamp, x long"), "k", "t", "e", {"n": F.lit(1), "s": F.col("x")}
    )
    before = lambda k, t: [x for key, e, x in events if k and t and e and key == k and e <= t]
    assert sorted(tuple(r) for r in got.select("id", "n", "s").collect()) == [(i, len(before(k, t)), sum(before(k, t))) for i, k, t in asked]
