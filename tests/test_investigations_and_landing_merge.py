"""Outcomes by rule, and the merge of landed with delivered claims, on made-up rows."""

import datetime as dt
import io
import zipfile

from claimflow.plans.investigations import investigation_outcome_by_rule
from tests.fixtures import claim, claims_frame
from tests.landing_rows import HEADER

T = dt.datetime
DAY = T(2024, 1, 1)


def test_outcomes_by_rule_count_each_labeled_claim_once(spark, tmp_path):
    claims = [
        claim("S", DAY, 20000, CLAIM_STATUS="A", RISK_SEGMENTATION="H", INCIDENT_SEVERITY="Major Loss"),
        claim("ELSEWHERE", DAY, 10, INCIDENT_STATE="CA"),
        claim("TWICE", DAY, 10),
        claim("OPEN", DAY, 10),
        claim("NONE", DAY, 10),
    ]
    cases = [(1, "S", "FRAUD"), (2, "ELSEWHERE", "NOT_FRAUD"), (3, "TWICE", "NOT_FRAUD"), (4, "TWICE", "FRAUD"), (5, "OPEN", None), (6, "UNKNOWN", "FRAUD")]
    claims_frame(spark, claims).write.parquet(str(tmp_path / "insurance_claim.parquet"))
    spark.createDataFrame(cases, "CASE_ID long, TRANSACTION_ID string, OUTCOME string").write.parquet(str(tmp_path / "claim_investigation.parquet"))
    spark.createDataFrame([("AG1", "NY", DAY)], "AGENT_ID string, STATE string, LOADED_AT timestamp").write.parquet(str(tmp_path / "agent.parquet"))
    got = {(r["RULE"], r["FLAG"]): (r["LABELED_CLAIMS"], r["FRAUD_CLAIMS"], r["FRAUD_RATE"]) for r in investigation_outcome_by_rule(spark, str(tmp_path)).collect()}
    assert got == {
        ("SUSPICIOUS", 1): (1, 1, 1.0),
        ("SUSPICIOUS", 0): (2, 1, 0.5),
        ("COLOCATION", 1): (2, 2, 1.0),
        ("COLOCATION", 0): (1, 0, 0.0),
        ("CLAIM_DEVIATION", -1): (3, 2, 2 / 3),
        ("ELIGIBLE_FOR_DISCOUNT", 0): (3, 2, 2 / 3),
    }


def _csv(*records):
    return "\n".join([HEADER, *(f"{name},2024-01-01,Motor,1,{amount},C,x,NY,1,NY,A,AG1,V1" for name, amount in records), ""])
