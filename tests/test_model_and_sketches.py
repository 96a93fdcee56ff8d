from pyspark.sql import functions as F

from claimflow.plans import fraud_model, investigations, reports
from claimflow.plans.current import current_claims
from claimflow.session import fresh_dir, join_path


def test_fraud_model_beats_chance_on_held_out_claims(spark, tables_mid):
    metrics = fraud_model.fraud_model_training(spark, tables_mid, join_path(fresh_dir(spark, "test_model"), "m")).first()
    assert metrics["TEST_CLAIMS"] > 100
    assert metrics["TEST_AUC_ROC"] > 0.65


def test_fraud_scores_every_current_claim(spark, tables_small):
    scores = fraud_model.fraud_score_batch(spark, tables_small)
    n = current_claims(spark, tables_small).count()
    assert scores.count() == scores.select("TRANSACTION_ID").distinct().count() == n
    lo, hi = scores.agg(F.min("FRAUD_SCORE"), F.max("FRAUD_SCORE")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_anomaly_clusters_flag_about_the_tail(spark, tables_small):
    out = fraud_model.claim_amount_anomaly_clusters(spark, tables_small)
    n = out.count()
    flagged = out.filter("IS_ANOMALY").count()
    assert n == current_claims(spark, tables_small).count()
    assert 0 < flagged <= 0.03 * n


def test_quantiles_within_rank_error(spark, tables_mid):
    got = {r["INSURANCE_TYPE"]: r for r in reports.claim_amount_quantiles_by_type(spark, tables_mid).collect()}
    amounts = (
        current_claims(spark, tables_mid).filter(F.col("CLAIM_AMOUNT").isNotNull())
        .select("INSURANCE_TYPE", "CLAIM_AMOUNT").toPandas()
    )
    for kind, group in amounts.groupby("INSURANCE_TYPE", dropna=False):
        values = sorted(group["CLAIM_AMOUNT"])
        n = len(values)
        row = got[None if kind != kind else kind]
        assert row["CLAIMS"] == n
        for q, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks), (kind, col)


def test_distinct_customers_close_and_exact_when_small(spark, tables_mid):
    approx = {r["AGENT_ID"]: r["APPROX_CUSTOMERS"] for r in reports.distinct_customers_per_agent_approx(spark, tables_mid).collect()}
    exact = {
        r["AGENT_ID"]: r["n"]
        for r in current_claims(spark, tables_mid).filter(F.col("AGENT_ID").isNotNull())
        .groupBy("AGENT_ID").agg(F.countDistinct("CUSTOMER_ID").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for agent, n in exact.items():
        if n < 100:
            assert approx[agent] == n
        else:
            assert abs(approx[agent] - n) <= 0.05 * n


def test_score_deciles_cover_labeled_claims_and_rise(spark, tables_mid):
    from claimflow.plans.investigations import labeled_claims

    rows = sorted(fraud_model.fraud_score_deciles(spark, tables_mid).collect(), key=lambda r: r["DECILE"])
    assert sum(r["LABELED_CLAIMS"] for r in rows) == labeled_claims(spark, tables_mid).count()
    assert [r["DECILE"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["FRAUD_RATE"] > rows[0]["FRAUD_RATE"]


def test_features_of_some_claims_are_those_among_all(spark, tables_small, monkeypatch):
    def again(*_):
        raise AssertionError("current claims are found a second time")

    monkeypatch.setattr(investigations, "current_claims", again)
    some = current_claims(spark, tables_small).filter("CLAIM_AMOUNT % 7 = 0").select("TRANSACTION_ID")
    every = fraud_model.claim_features(spark, tables_small).join(some, "TRANSACTION_ID", "left_semi")
    got = fraud_model.claim_features(spark, tables_small, some)
    assert got.count() == some.count() > 50
    assert got.exceptAll(every).count() == every.exceptAll(got).count() == 0


def test_clustered_claims_are_spread_by_their_number(spark, tables_small, monkeypatch):
    monkeypatch.setattr(fraud_model, "CLUSTERED_PER_TASK", 150)
    out = fraud_model.claim_amount_anomaly_clusters(spark, tables_small)
    assert out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).head()[0] < 300
