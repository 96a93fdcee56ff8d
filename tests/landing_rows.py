"""Made-up landed files for the landing tests (not real claim data)."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

HEADER = (
    "TRANSACTION_ID,TXN_DATE_TIME,INSURANCE_TYPE,PREMIUM_AMOUNT,CLAIM_AMOUNT,CUSTOMER_ID,"
    "ADDRESS_LINE1,STATE,POSTAL_CODE,INCIDENT_STATE,CLAIM_STATUS,AGENT_ID,VENDOR_ID"
)

# Plain CSV with a byte-order mark, quoting, an embedded line break, an empty
# time, a short line, a bad time, a bad number and a repeated record.
CSV_A = (
    "﻿" + HEADER + "\n"
    'T1,2024-01-02 03:04:05,Motor,10.50,100,C1,"1 Main St, Apt ""B""",NY,01234,NY,A,AG1,V1\n'
    'T2,2024-01-03,Life,20,200,C2,"line one\nline two",CA,00007,CA,D,AG2,\n'
    "T3,,Travel,,,C3, padded ,TX,,TX,A,,\n"
    "T4,2024-01-04 00:00:00,Motor,1,2\n"
    "T5,04/01/2024 10:00,Motor,1.0,2,C5,x,NY,1,NY,A,AG1,V1\n"
    "T6,2024-01-05 00:00:00,Motor,1.0,N/A,C6,x,NY,1,NY,A,AG1,V1\n"
    'T1,2024-01-02 03:04:05,Motor,10.50,100,C1,"1 Main St, Apt ""B""",NY,01234,NY,A,AG1,V1\n'
)
# Columns in another order, Windows line ends.
CSV_B = (
    "VENDOR_ID,AGENT_ID,CLAIM_STATUS,INCIDENT_STATE,POSTAL_CODE,STATE,ADDRESS_LINE1,CUSTOMER_ID,"
    "CLAIM_AMOUNT,PREMIUM_AMOUNT,INSURANCE_TYPE,TXN_DATE_TIME,TRANSACTION_ID\r\n"
    "V9,AG9,P,GA,30301,GA,9 Elm,C9,900,9.99,Health,2023-12-31 23:59:59,T9\r\n"
)
MEMBER = HEADER + "\nZ1,2022-05-05 05:05:05,Pet,3.5,35,CZ,z,OH,44101,OH,A,AG3,V3\nZ2,bad,Pet,3.5,35,CZ,z,OH,44101,OH,A,AG3,V3\n"


def zip_bytes() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("claims_a.csv", MEMBER)
        z.writestr("nested/deeper/claims_b.csv", HEADER + "\nZ3,2022-06-06,Pet,1,1,CZ,z,OH,1,OH,A,AG3,V3\n")
        z.writestr("../escape.csv", HEADER + "\nZ4,2022-07-07,Pet,1,1,CZ,z,OH,1,OH,A,AG3,V3\n")
        z.writestr("readme.txt", "two members\n")
        z.writestr("empty.csv", "")
    return buf.getvalue()


def landing_rows():
    t = dt.datetime(2024, 6, 1, 12)
    files = [
        (1, "landing/insurance/2024/06/01/a.csv", CSV_A.encode("utf-8")),
        (2, "landing/insurance/2024/06/01/b.csv", CSV_B.encode("utf-8")),
        (3, "landing/insurance/2024/06/01/c.CSV", CSV_B.encode("utf-8")),
        (4, "landing/insurance/2024/06/01/d.zip", zip_bytes()),
        (5, "landing/insurance/2024/06/01/e.json", b'{"batch": 1}'),
        (6, "landing/insurance/2024/06/01/_SUCCESS", b""),
        (7, "landing/insurance/2024/06/01/_hidden.csv", HEADER.encode() + b"\n"),
        (8, "landing/insurance/2024/06/01/empty.csv", b""),
    ]
    return [(fid, path, t, len(content), content) for fid, path, content in files]


LANDING_SCHEMA = "FILE_ID long, PATH string, MODIFIED_AT timestamp, LENGTH long, CONTENT binary"


def landing_frame(spark, rows=None):
    return spark.createDataFrame(rows or landing_rows(), LANDING_SCHEMA)
