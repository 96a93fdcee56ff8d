import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators import rules
from claimflow.operators.versions import as_of, earliest_per_key, latest_per_key, validity_intervals


def test_colocation_null_and_case(spark):
    df = spark.createDataFrame(
        [("NY", "NY", "NY"), ("NY", "ny", "NY"), (None, "NY", "NY"), ("NY", None, "NY"), ("NY", "NY", None)],
        "CUSTOMER_STATE string, AGENT_STATE string, INCIDENT_STATE string",
    )
    assert [r[0] for r in df.select(rules.colocation()).collect()] == [1, 0, 0, 0, 0]


def test_authority_repair(spark):
    df = spark.createDataFrame(
        [("Ambulance", 1), ("None", 1), (None, 1), ("Police", 1), ("Fire", 0), ("Fire", None), ("police", 1)],
        "AUTHORITY_CONTACTED string, POLICE_REPORT_AVAILABLE int",
    )
    out = df.select(rules.repaired_authority().alias("a"), rules.flag(rules.authority_needs_repair()).alias("r"))
    assert [tuple(r) for r in out.collect()] == [
        ("Police", 1), ("Police", 1), (None, 0), ("Police", 0), ("Fire", 0), ("Fire", 0), ("Police", 1)
    ]


def test_premium_repricing_exact_types_and_rounding(spark):
    df = spark.createDataFrame(
        [("Mobile", 100.0), ("Travel", 1.05), ("Health", 10.0), ("Property", 0.05), ("Life", 50.0),
         ("Motor", 100.0), ("MOTOR", 100.0), ("Motor ", 100.0), (None, 7.77), ("Pet", 3.0), ("Life", None)],
        "INSURANCE_TYPE string, PREMIUM_AMOUNT double",
    )
    got = [r[0] for r in df.select(rules.repriced_premium()).collect()]
    # 1.05 * 0.9 is 0.9450000000000001 in binary, so it rounds up to 0.95.
    assert got == [90.0, 0.95, 10.7, 0.05, 51.0, 102.0, 100.0, 100.0, 7.77, 3.0, None]


def test_discount_thresholds(spark):
    df = spark.createDataFrame(
        [(61, "N", 4), (60, "N", 4), (61, "N", 3), (61, "Y", 8), (None, "N", 4), (120, "N", None)],
        "TENURE int, EMPLOYMENT_STATUS string, NO_OF_FAMILY_MEMBERS int",
    )
    assert [r[0] for r in df.select(rules.discount_eligible()).collect()] == [1, 0, 0, 0, 0, 0]


def test_suspicious_strict_and_inclusive(spark):
    df = spark.createDataFrame(
        [("A", "H", "Major Loss", 15001), ("A", "H", "Major Loss", 15000), ("D", "H", "Major Loss", 20000),
         ("A", "M", "Major Loss", 20000), ("A", "H", "Total Loss", 20000), ("A", "H", "Major Loss", None)],
        "CLAIM_STATUS string, RISK_SEGMENTATION string, INCIDENT_SEVERITY string, CLAIM_AMOUNT long",
    )
    assert [r[0] for r in df.select(rules.suspicious()).collect()] == [1, 0, 0, 0, 0, 0]
    assert [r[0] for r in df.select(rules.suspicious(inclusive=True)).collect()] == [1, 1, 0, 0, 0, 0]


def _versions(spark):
    t = dt.datetime
    return spark.createDataFrame(
        [("a", t(2024, 1, 1), "old"), ("a", t(2024, 3, 1), "new"), ("a", t(2024, 3, 1), "new"),
         ("b", t(2024, 2, 1), "only"), ("c", t(2024, 8, 1), "late")],
        "ID string, LOADED_AT timestamp, V string",
    )


def test_latest_and_earliest(spark):
    df = _versions(spark)
    assert sorted(tuple(r) for r in latest_per_key(df, "ID", "LOADED_AT").select("ID", "V").collect()) == [
        ("a", "new"), ("b", "only"), ("c", "late")
    ]
    assert sorted(tuple(r) for r in earliest_per_key(df, "ID", "LOADED_AT").select("ID", "V").collect()) == [
        ("a", "old"), ("b", "only"), ("c", "late")
    ]


def test_as_of_ignores_later_loads(spark):
    out = as_of(_versions(spark), "ID", "LOADED_AT", F.lit(dt.datetime(2024, 2, 15)))
    assert sorted(tuple(r) for r in out.select("ID", "V").collect()) == [("a", "old"), ("b", "only")]


def test_validity_intervals(spark):
    out = validity_intervals(_versions(spark), "ID", "LOADED_AT").select("ID", "VALID_FROM", "VALID_TO", "IS_CURRENT")
    got = sorted(tuple(r) for r in out.collect())
    t = dt.datetime
    assert got == [
        ("a", t(2024, 1, 1), t(2024, 3, 1), False),
        ("a", t(2024, 3, 1), None, True),
        ("b", t(2024, 2, 1), None, True),
        ("c", t(2024, 8, 1), None, True),
    ]
