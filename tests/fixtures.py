"""Small tables built by the tests."""

from __future__ import annotations

import datetime as dt

# Made-up water levels at three gauges, one per river, read once a week; a
# small table for profile, rename and range-frame checks.
GAUGE_LEVELS = {
    ("Quay", "Oder"): [8.0, 6.0, 7.0, 9.0],
    ("Bridge", "Isar"): [2.0, 4.0, 6.0, 1.0],
    ("Lock", "Elbe"): [1.5, 2.5, 3.5, 4.5],
}
GAUGE_DATES = [dt.date(2024, 3, 1) + dt.timedelta(weeks=i) for i in range(4)]

# Mean level over days -20 to -1 per river and date, worked out by hand: at most the two readings before.
GAUGE_TRAILING_20D = {
    "Oder": [None, 8.0, 7.0, 6.5],
    "Isar": [None, 2.0, 3.0, 5.0],
    "Elbe": [None, 1.5, 2.0, 3.0],
}


def gauge_frame(spark):
    rows = [
        (name, river, level, GAUGE_DATES[i])
        for (name, river), levels in GAUGE_LEVELS.items()
        for i, level in enumerate(levels)
    ]
    return spark.createDataFrame(rows, "station string, river string, level double, date date")


CLAIM_SCHEMA = (
    "TRANSACTION_ID string, TXN_DATE_TIME timestamp, LOADED_AT timestamp, CUSTOMER_ID string, "
    "CUSTOMER_NAME string, POLICY_NUMBER string, POLICY_EFF_DT date, INSURANCE_TYPE string, "
    "PREMIUM_AMOUNT double, CLAIM_AMOUNT bigint, ADDRESS_LINE1 string, ADDRESS_LINE2 string, CITY string, "
    "STATE string, POSTAL_CODE string, AGE int, TENURE int, EMPLOYMENT_STATUS string, "
    "NO_OF_FAMILY_MEMBERS int, RISK_SEGMENTATION string, CLAIM_STATUS string, INCIDENT_SEVERITY string, "
    "AUTHORITY_CONTACTED string, POLICE_REPORT_AVAILABLE int, ANY_INJURY int, INCIDENT_STATE string, "
    "INCIDENT_CITY string, INCIDENT_HOUR_OF_THE_DAY int, AGENT_ID string, VENDOR_ID string"
)
CLAIM_COLUMNS = [c.split()[0] for c in CLAIM_SCHEMA.split(", ")]


def claim(txn, when, amount, kind="Life", loaded=None, **fields):
    """A made-up claim row with defaults for the columns a test does not set."""
    base = {
        "TRANSACTION_ID": txn,
        "TXN_DATE_TIME": when,
        "LOADED_AT": loaded or dt.datetime(2026, 1, 1),
        "CUSTOMER_ID": "CU1",
        "CUSTOMER_NAME": "Test Person",
        "POLICY_NUMBER": "P1",
        "POLICY_EFF_DT": dt.date(2019, 1, 1),
        "INSURANCE_TYPE": kind,
        "PREMIUM_AMOUNT": 100.0,
        "CLAIM_AMOUNT": amount,
        "ADDRESS_LINE1": "1 Test St",
        "ADDRESS_LINE2": None,
        "CITY": "Town",
        "STATE": "NY",
        "POSTAL_CODE": "01234",
        "AGE": 40,
        "TENURE": 12,
        "EMPLOYMENT_STATUS": "Y",
        "NO_OF_FAMILY_MEMBERS": 2,
        "RISK_SEGMENTATION": "L",
        "CLAIM_STATUS": "A",
        "INCIDENT_SEVERITY": "Minor Loss",
        "AUTHORITY_CONTACTED": "Police",
        "POLICE_REPORT_AVAILABLE": 0,
        "ANY_INJURY": 0,
        "INCIDENT_STATE": "NY",
        "INCIDENT_CITY": "Town",
        "INCIDENT_HOUR_OF_THE_DAY": 10,
        "AGENT_ID": "AG1",
        "VENDOR_ID": None,
    }
    base.update(fields)
    return tuple(base[c] for c in CLAIM_COLUMNS)


def claims_frame(spark, rows):
    return spark.createDataFrame(rows, CLAIM_SCHEMA)
