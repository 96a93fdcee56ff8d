"""The released claims link up by token, but name nobody."""

import datetime as dt
import hmac

import pytest
from pyspark.sql import functions as F

from claimflow.plans import deidentified as module
from claimflow.plans.deidentified import PROFILE, claims_deidentified_share, deidentified, share_key, tokens
from tests.fixtures import claim, claims_frame

# Made up for the test.
KEY = b"0123456789 a key for tests"
T = dt.datetime(2024, 3, 7)


def test_tokens_and_rare_profiles(spark):
    common = [claim(f"T{i}", T, i, CUSTOMER_ID=f"C{i % 5}", AGE=40 + i, AGENT_ID="T1") for i in range(8)]
    rare = [claim(f"R{i}", T, i, CUSTOMER_ID=f"C{i % 4}", AGE=35, AGENT_ID=None) for i in range(8)]
    nameless = [claim(f"N{i}", None, i, CUSTOMER_ID=None, AGE=None, EMPLOYMENT_STATUS=None) for i in range(9)]
    unknown = [claim(f"U{i}", T, i, CUSTOMER_ID=f"D{i}", AGE=None, STATE=None) for i in range(5)]
    released = deidentified(claims_frame(spark, common + rare + nameless + unknown), KEY)
    rows = {r.CLAIM_TOKEN: r for r in released.collect()}
    token = lambda text: hmac.digest(KEY, text.encode(), "sha256").hex()
    assert len(rows) == 30
    first = rows[token("T1")]
    assert (first.CUSTOMER_TOKEN, first.AGENT_TOKEN, first.CLAIM_MONTH) == (token("C1"), token("T1"), dt.date(2024, 3, 1))
    profile = lambda text: tuple(rows[token(text)][c] for c in PROFILE)
    assert profile("T7") == (40, "NY", "Y")
    assert profile("R1") == profile("N1") == (None, None, None)
    assert profile("U1") == (None, None, "Y")
    assert rows[token("R1")].AGENT_TOKEN is None and rows[token("N1")].CUSTOMER_TOKEN is None
    shown = released._jdf.queryExecution().toString()
    assert "0123456789" not in shown and KEY.hex() not in shown.lower()


def test_keys(spark, monkeypatch, tables_small):
    with pytest.raises(ValueError):
        tokens(F.lit("x"), b"short")
    monkeypatch.delenv("CLAIMFLOW_SHARE_KEY", raising=False)
    assert share_key() != share_key()
    monkeypatch.setenv("CLAIMFLOW_SHARE_KEY", "made up for this test")
    once, again = (claims_deidentified_share(spark, tables_small) for _ in range(2))
    assert once.exceptAll(again).count() == 0 and once.count() > 1000


def test_claims_are_merged_once_and_do_not_stay(spark, tables_small, monkeypatch):
    seen = []
    monkeypatch.setattr(module, "deidentified", lambda claims, key: seen.append(claims) or deidentified(claims, key))
    assert claims_deidentified_share(spark, tables_small, key=KEY).count() > 1000
    assert "Window" not in seen[0]._jdf.queryExecution().toString()
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist|PATH_NOT_FOUND"):
        seen[0].collect()
