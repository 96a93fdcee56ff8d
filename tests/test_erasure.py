"""Identities of expired customers go from claims and landed files; everything else stays to the byte."""

import csv
import datetime as dt
import io
import zipfile

import pytest
from claimflow.plans.erasure import erase_expired_customers, expired_customer_erasure, without_identities
from claimflow.session import fresh_dir, shared_dir
from claimflow.sources.tables import CLAIMS, LANDING, read_table
from tests.fixtures import claim, claims_frame
from tests.landing_rows import LANDING_SCHEMA

CUTOFF = "2023-01-01 00:00:00"
OLD, CUT = dt.datetime(2022, 12, 31, 23, 59, 59), dt.datetime(2023, 1, 1)
# Made up for the test: quotes, line breaks, bad records, blank lines and a byte that isn't UTF-8.
PLAIN = (
    '\ufeff"CUSTOMER_ID",NOTE,ADDRESS_LINE1,POSTAL_CODE\r\n'
    'GONE,"a ""b"", c","1 Main\nSt",01234\r\n'
    'KEPT,"x",  2 Elm ,00007\r\n'
    "\r\n"
    "GONE,short\n"
    '"GONE",a,b,c,too many\n'
    " GONE,near,3 Oak,1\n"
    ",none,4 Fir,2\n"
    "LANDED,last,5 Ash,3"
).encode() + b" \xff"
PLAIN_AFTER = (
    '\ufeff"CUSTOMER_ID",NOTE,ADDRESS_LINE1,POSTAL_CODE\r\n'
    ',"a ""b"", c",,\r\n'
    'KEPT,"x",  2 Elm ,00007\r\n'
    "\r\n"
    ",short\n"
    ",a,,,too many\n"
    " GONE,near,3 Oak,1\n"
    ",none,4 Fir,2\n"
    "LANDED,last,5 Ash,3"
).encode() + b" \xff"
ONE_COLUMN = b"CUSTOMER_ID\nGONE\nKEPT\n"


def archive():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.comment = b"a remark"
        z.writestr("in/a.CSV", PLAIN)
        z.writestr("readme.txt", "GONE stays here")
        z.writestr("damaged.csv", b"CUSTOMER_ID\nGONE\n" * 50, zipfile.ZIP_STORED)
        z.writestr("last.csv", ONE_COLUMN)
    return packed.getvalue().replace(b"CUSTOMER_ID\nGONE\nCUSTOMER_ID", b"CUSTOMER_ID\nLOST\nCUSTOMER_ID", 1)


def erased(spark, claims, files, cases):
    out = fresh_dir(spark, "test_erasure")
    landing = spark.createDataFrame([(i, path, when, len(data), data) for i, (path, when, data) in enumerate(files)], LANDING_SCHEMA)
    opened = spark.createDataFrame(cases, "CASE_ID string, TRANSACTION_ID string, CLOSED_AT timestamp")
    erase_expired_customers(claims_frame(spark, claims), landing, opened, CUTOFF, out)
    return read_table(spark, out, CLAIMS), {r.PATH: r for r in read_table(spark, out, LANDING).collect()}


def test_nothing_to_erase(spark):
    after, landed = erased(spark, [], [], [])
    assert after.count() == 0 and landed == {}


def records(files):
    """(time, customer) of every landed record, read plainly."""
    for path, when, content in files:
        texts = [bytes(content)] if path.lower().endswith(".csv") else []
        if path.endswith(".zip"):
            z = zipfile.ZipFile(io.BytesIO(bytes(content)))
            texts = [z.read(n) for n in z.namelist() if n.lower().endswith(".csv")]
        for text in texts:
            lines = [r for r in csv.reader(io.StringIO(text.decode("utf-8-sig"), newline="")) if r]
            place = lines[0].index("CUSTOMER_ID")
            yield from ((when, r[place]) for r in lines[1:] if len(r) > place and r[place])


def test_no_ids_are_left_behind(spark, tables_small):
    expired_customer_erasure(spark, tables_small)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/claimflow/customers_to_keep")
    assert len(folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)) == 0


def test_claims_since_the_cutoff_are_not_looked_up(spark):
    old, new = dt.datetime(2022, 12, 31), dt.datetime(2023, 1, 1)
    claims = claims_frame(spark, [claim("T1", old, 1, loaded=old), claim("T2", old, 2, loaded=new), claim("T3", old, 3, loaded=old, CUSTOMER_ID=None)])
    got = without_identities(claims, spark.createDataFrame([], "CUSTOMER_ID string"), CUTOFF)
    assert {r.TRANSACTION_ID: (r.CUSTOMER_ID, r.CITY) for r in got.collect()} == {"T1": (None, None), "T2": ("CU1", "Town"), "T3": (None, "Town")}
