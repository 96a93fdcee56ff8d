"""Approvals during an open investigation are alerted once, whichever of the two is delivered first."""

import datetime as dt
import time

import pytest

from claimflow.session import fresh_dir, join_path
from claimflow.streaming.case_alerts import run_open_case_approvals
from tests.fixtures import CLAIM_SCHEMA, claim

CASES = "CASE_ID bigint, TRANSACTION_ID string, OPENED_AT timestamp, CLOSED_AT timestamp, OUTCOME string"


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.fixture
def feeds(spark):
    root = fresh_dir(spark, "test_case_alerts")

    def deliver(name, rows):
        schema = CLAIM_SCHEMA if name == "claims" else CASES
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(join_path(root, name))
        time.sleep(0.05)

    def run():
        stream = lambda name, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(join_path(root, name))
        alerts = run_open_case_approvals(stream("claims", CLAIM_SCHEMA), stream("cases", CASES), join_path(root, "checkpoint"), join_path(root, "alerts"))
        return sorted((r.CASE_ID, r.TRANSACTION_ID, r.LOADED_AT.day, r.CLAIM_AMOUNT) for r in alerts.collect())

    deliver("claims", [])
    deliver("cases", [])
    return deliver, run


def test_either_side_may_wait_and_nothing_repeats(feeds):
    deliver, run = feeds
    approved = lambda txn, n, **more: claim(txn, day(1), n, loaded=day(n), **more)
    deliver("claims", [approved("EARLY", 5), approved("EARLY", 5), approved("EARLY", 6, CLAIM_STATUS="P")])
    deliver("cases", [(1, "LATE", day(4), None, None)])
    assert run() == []
    # Each side now gets what the other one has waited with since the last run.
    deliver("cases", [(2, "EARLY", day(5), day(6), "FRAUD"), (3, "EARLY", day(2), None, None)])
    deliver("claims", [approved("LATE", 9), approved("LATE", 3)])
    want = [(1, "LATE", 9, 9), (2, "EARLY", 5, 5), (3, "EARLY", 5, 5)]
    assert run() == want
    assert run() == want
    # Delivered again, and a version from the instant that a case was closed.
    deliver("claims", [approved("LATE", 9), approved("EARLY", 6, AGENT_ID=None)])
    deliver("cases", [(1, "LATE", day(4), None, None)])
    assert run() == sorted([*want, (3, "EARLY", 6, 6)])
