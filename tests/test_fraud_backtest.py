"""Scores rank fraud well, and nothing from a quarter or later changes them."""

from pyspark.sql import functions as F

from claimflow.operators.instants import in_force
from claimflow.plans import fraud_backtest
from claimflow.plans.fraud_backtest import backtest, fraud_model_backtest, ranking_report
from claimflow.sources.tables import CLAIMS, INVESTIGATIONS, read_table


def test_ranking_of_past_cases(spark, tables_mid, tmp_path):
    report = str(tmp_path / "report")
    got = fraud_model_backtest(spark, tables_mid, report).toPandas()
    cases = read_table(spark, tables_mid, INVESTIGATIONS).filter("OUTCOME IS NOT NULL").toPandas()
    assert sorted(got.CASE_ID) == sorted(cases.CASE_ID)
    for quarter, rows in got.groupby("TEST_QUARTER"):
        taught = cases[cases.CLOSED_AT < str(quarter)]
        assert set(rows.TRAINING_CASES) == {len(taught)}
        assert rows.SCORE.isna().all() if taught.OUTCOME.eq("FRAUD").nunique() < 2 else rows.SCORE.between(0, 1).all()
    late = got[got.TRAINING_CASES >= 500].assign(TEST_QUARTER="all")
    ranked = ranking_report(spark.createDataFrame(late)).head()
    frauds, others = late[late.IS_FRAUD == 1].SCORE, late[late.IS_FRAUD == 0].SCORE
    assert abs(ranked.WELL_RANKED - sum((f > others).mean() + (f == others).mean() / 2 for f in frauds) / len(frauds)) < 1e-9
    assert ranked.WELL_RANKED >= 0.6
    assert spark.read.parquet(report).count() == got[got.SCORE.notna()].TEST_QUARTER.nunique()


def test_no_hindsight(spark, tables_small):
    cases, claims = (read_table(spark, tables_small, name) for name in (INVESTIGATIONS, CLAIMS))
    # The first day of a quarter: later cases are taken away, and open ones have another outcome.
    then = F.lit("2023-07-01").cast("timestamp")
    changed = cases.filter(F.col("OPENED_AT") < then).withColumn("OUTCOME", F.when(F.col("CLOSED_AT") >= then, "NOT_FRAUD").otherwise(F.col("OUTCOME")))
    scores = lambda found: {r.CASE_ID: r.SCORE and round(r.SCORE, 9) for r in found.filter("TEST_QUARTER < '2023-07-01'").collect()}
    got = scores(backtest(changed, claims.filter(F.col("LOADED_AT") < then)))
    assert got and got == scores(backtest(cases, claims))
    assert backtest(cases.limit(0), claims).count() == 0


def test_known_facts_are_found_once_and_without_names(spark, tables_small, monkeypatch):
    asked = []
    monkeypatch.setattr(fraud_backtest, "in_force", lambda *args: asked.append(args[1].columns) or in_force(*args))
    backtest(*(read_table(spark, tables_small, name) for name in (INVESTIGATIONS, CLAIMS)))
    assert len(asked) == 1 and "AGENT_ID" in asked[0]
    assert not {"CUSTOMER_NAME", "ADDRESS_LINE1", "POLICY_NUMBER"} & set(asked[0])
