"""A replay moves records from the quarantine to the claims once, or not at all."""

import pytest

from claimflow.plans.quarantine_replay import LandedClaims
from claimflow.session import fresh_dir, join_path
from tests.landing_rows import HEADER, landing_frame, landing_rows

TAIL = "C1,1 Main St,NY,01234,NY,A,AG1,V1\n"
OTHER_FORMS = HEADER + "\n" + "".join(
    f"{txn},{when},Motor,1.5,{amount},{TAIL}"
    for txn, when, amount in [
        ("GOOD", "2024-01-02", "5"),
        ("BOTH", "31/12/2023 23:59", "N/A"),
        ("BOTH", "31/12/2023 23:59", "N/A"),
        ("NODAY", "31/02/2023 10:00", "5"),
        ("MONTHFIRST", "12/31/2023 10:00", "5"),
        ("SHORT", "1/2/2023 10:00", "5"),
        ("LOWER", "2024-01-02", "n/a"),
        ("BLANK", "2024-01-02", " N/A"),
    ]
)


@pytest.fixture
def landed(spark):
    _, path, modified, _, _ = landing_rows()[0]
    rows = landing_rows() + [(99, path.replace("a.csv", "z.csv"), modified, 1, OTHER_FORMS.encode())]
    table = LandedClaims(spark, fresh_dir(spark, "test_landed_claims"))
    table.load(landing_frame(spark, rows))
    return table


def ids(table):
    return sorted(r.TRANSACTION_ID for r in table.collect())


def raw(table):
    return sorted(r.RAW.split(",")[0] for r in table.quarantine().collect())


def test_recovered_once(landed):
    before, bad = ids(landed.claims()), raw(landed)
    assert bad == ["BLANK", "BOTH", "BOTH", "LOWER", "MONTHFIRST", "NODAY", "SHORT", "T4", "T5", "T6", "Z2"]
    recovered = landed.replay()
    assert ids(recovered) == ["BOTH", "BOTH", "T5", "T6"]
    both = recovered.filter("TRANSACTION_ID = 'BOTH'").first()
    assert (both.TXN_DATE_TIME.isoformat(), both.CLAIM_AMOUNT, both.PREMIUM_AMOUNT, both.MEMBER_NAME) == ("2023-12-31T23:59:00", None, 1.5, None)
    for _ in range(2):
        assert ids(landed.claims()) == sorted(before + ["BOTH", "BOTH", "T5", "T6"])
        assert raw(landed) == ["BLANK", "LOWER", "MONTHFIRST", "NODAY", "SHORT", "T4", "Z2"]
        assert ids(landed.replay()) == []


def test_stopped_before_its_commit(spark, landed):
    before, bad = ids(landed.claims()), raw(landed)
    # What a replay leaves that was stopped while it wrote: rows, but no marker.
    left = join_path(landed.path, "version=00000002.stopped")
    landed.claims().limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert (ids(landed.claims()), raw(landed)) == (before, bad)
    assert ids(landed.replay()) == ["BOTH", "BOTH", "T5", "T6"]
    assert len(ids(landed.claims())) == len(before) + 4


def test_later_files_join_the_quarantine(spark, landed):
    landed.replay()
    _, path, modified, _, _ = landing_rows()[0]
    landed.load(landing_frame(spark, [(100, path.replace("a.csv", "y.csv"), modified, 1, OTHER_FORMS.encode())]))
    assert raw(landed) == sorted(["BLANK", "LOWER", "MONTHFIRST", "NODAY", "SHORT"] * 2 + ["BOTH", "BOTH", "T4", "Z2"])
    assert ids(landed.replay()) == ["BOTH", "BOTH"]


def test_nothing_landed(spark):
    table = LandedClaims(spark, fresh_dir(spark, "test_landed_claims"))
    assert table.claims().count() == table.quarantine().count() == table.replay().count() == 0
