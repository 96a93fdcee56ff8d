"""Would a fraud model have worked?  Past cases scored with what was known at the time.

For each quarter, evidence is learned from the cases closed before it: how much more often fraud was found
where a claim had this type, that agent, and so on.  All quarters are learned in one job, since a case
counts for every quarter after its close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.operators import rules
from claimflow.operators.instants import in_force
from claimflow.session import fresh_dir, stored, use_utc
from claimflow.sources.tables import CLAIMS, INVESTIGATIONS, read_table

#: Values that few cases had say little: each starts with so many cases of average outcome.
AVERAGE_CASES = 20.0
AS_THEY_ARE = (
    "AGENT_ID", "VENDOR_ID", "RISK_SEGMENTATION", "INCIDENT_SEVERITY", "CLAIM_STATUS", "AUTHORITY_CONTACTED",
    "EMPLOYMENT_STATUS", "POLICE_REPORT_AVAILABLE", "ANY_INJURY", "NO_OF_FAMILY_MEMBERS",
)
_EVERY = "every case"
#: Traits with as many values as there are agents and vendors; all others have few.
_NAMES = ("AGENT_ID", "VENDOR_ID")
_READ = (*AS_THEY_ARE, "INSURANCE_TYPE", "CLAIM_AMOUNT", "PREMIUM_AMOUNT", "TENURE", "INCIDENT_HOUR_OF_THE_DAY")


def _traits() -> Column:
    """What a claim's version says, as an array of TRAIT and VALUE."""
    size = lambda c: F.floor(F.log2(F.greatest(F.col(c).cast("double"), F.lit(1.0))) * 2)
    values = {c: F.col(c) for c in AS_THEY_ARE} | {
        "TYPE": F.lower(F.trim("INSURANCE_TYPE")),
        "AMOUNT": size("CLAIM_AMOUNT"),
        "PREMIUM": size("PREMIUM_AMOUNT"),
        "YEARS": F.floor(F.col("TENURE") / 12),
        "TIME_OF_DAY": F.floor(F.col("INCIDENT_HOUR_OF_THE_DAY") / 6),
        "SUSPICIOUS": rules.suspicious(),
        _EVERY: F.lit(""),
    }
    return F.array(*[F.struct(F.lit(n).alias("TRAIT"), F.coalesce(v.cast("string"), F.lit("(none)")).alias("VALUE")) for n, v in values.items()])


def backtest(cases: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per case with an outcome: CASE_ID, TEST_QUARTER, TRAINING_CASES, IS_FRAUD and SCORE, the
    likelihood of fraud.  SCORE is null where the cases to learn from lack fraud or lack anything else."""
    quarter = lambda at: F.to_date(F.date_trunc("quarter", at))
    judged = cases.filter("OUTCOME IS NOT NULL").select(
        "CASE_ID", "TRANSACTION_ID", "OPENED_AT", "CLOSED_AT", quarter("OPENED_AT").alias("TEST_QUARTER"), F.when(F.col("OUTCOME") == "FRAUD", 1).otherwise(0).alias("IS_FRAUD")
    )
    versions = claims.select("TRANSACTION_ID", "LOADED_AT", *_READ).join(judged.select("TRANSACTION_ID").distinct(), "TRANSACTION_ID", "left_semi")
    # A case that was closed before it was opened teaches only what was known at its close.
    early = F.col("CLOSED_AT").isNotNull() & ~F.least("OPENED_AT", "CLOSED_AT").eqNullSafe(F.col("OPENED_AT"))
    asks = judged.withColumns({"CLOSED": quarter("CLOSED_AT"), "ASKS": F.lit(True), "SEEN_AT": F.col("OPENED_AT")})
    taught = asks.filter(early).withColumns({"ASKS": F.lit(False), "SEEN_AT": F.col("CLOSED_AT")})
    both = asks.withColumn("CLOSED", F.when(~early, F.col("CLOSED"))).unionByName(taught)
    # Both learning and scoring read what was known, so it is found once.
    known = stored(in_force(both, versions, "TRANSACTION_ID", "SEEN_AT", "LOADED_AT"), "known_at_cases")

    latest = F.lit(judged.agg(F.max("TEST_QUARTER")).head()[0]).cast("date")
    lessons = known.filter("CLOSED IS NOT NULL").select("IS_FRAUD", "CLOSED", F.inline(_traits()))
    per_quarter = lessons.groupBy("TRAIT", "VALUE", "CLOSED").agg(F.sum("IS_FRAUD").alias("FRAUDS"), F.count(F.lit(1)).alias("CASES"))
    later = F.sequence(F.add_months("CLOSED", 3), latest, F.expr("INTERVAL 3 MONTHS"))
    learned = stored(
        per_quarter.filter(F.add_months("CLOSED", 3) <= latest)
        .select("TRAIT", "VALUE", "FRAUDS", "CASES", F.explode(later).alias("TEST_QUARTER"))
        .groupBy("TEST_QUARTER", "TRAIT", "VALUE")
        .agg(F.sum("FRAUDS").alias("FRAUDS"), F.sum("CASES").alias("CASES")),
        "fraud_evidence",
    )
    overall = learned.filter(F.col("TRAIT") == _EVERY).select("TEST_QUARTER", F.col("CASES").alias("TRAINING_CASES"), (F.col("FRAUDS") / F.col("CASES")).alias("RATE"))
    odds = lambda frauds, others: F.log(frauds / others)
    rate, usual = F.col("RATE"), odds(F.col("RATE"), 1 - F.col("RATE"))
    evidence = learned.join(overall.filter("RATE > 0 AND RATE < 1"), "TEST_QUARTER").select(
        "TEST_QUARTER",
        "TRAIT",
        "VALUE",
        (odds(F.col("FRAUDS") + AVERAGE_CASES * rate, F.col("CASES") - F.col("FRAUDS") + AVERAGE_CASES * (1 - rate)) - usual).alias("EVIDENCE"),
    )
    asked = known.filter("ASKS").select("CASE_ID", "TEST_QUARTER", "IS_FRAUD", F.inline(_traits()))
    named = F.col("TRAIT").isin(*_NAMES)
    # The evidence of most traits is small enough to be broadcast. Then a case's traits are added up where the case is.
    weighed = [
        asked.filter(some).join(stored(evidence.filter(some), "weighed_evidence"), ["TEST_QUARTER", "TRAIT", "VALUE"], "left").select("CASE_ID", "TEST_QUARTER", "IS_FRAUD", "EVIDENCE")
        for some in (named, ~named)
    ]
    weighed = weighed[0].unionByName(weighed[1]).groupBy("CASE_ID", "TEST_QUARTER", "IS_FRAUD").agg(F.coalesce(F.sum("EVIDENCE"), F.lit(0.0)).alias("EVIDENCE"))
    score = F.when((rate > 0) & (rate < 1), 1 / (1 + F.exp(-(usual + F.col("EVIDENCE")))))
    return weighed.join(overall, "TEST_QUARTER", "left").select(
        "CASE_ID", "TEST_QUARTER", F.coalesce("TRAINING_CASES", F.lit(0)).cast("long").alias("TRAINING_CASES"), "IS_FRAUD", score.alias("SCORE")
    )


def ranking_report(scored: DataFrame) -> DataFrame:
    """Per TEST_QUARTER: CASES, FRAUDS and WELL_RANKED, the share of pairs of a fraud and another case in which
    the fraud has the higher score, ties counting half; null without such pairs."""
    per_score = scored.filter("SCORE IS NOT NULL").groupBy("TEST_QUARTER", "SCORE").agg(F.sum("IS_FRAUD").alias("F"), F.sum(1 - F.col("IS_FRAUD")).alias("O"))
    upto = F.sum("O").over(Window.partitionBy("TEST_QUARTER").orderBy("SCORE"))
    won = per_score.withColumn("WON", F.col("F") * (upto - F.col("O") / 2))
    totals = won.groupBy("TEST_QUARTER").agg(F.sum(F.col("F") + F.col("O")).alias("CASES"), F.sum("F").alias("FRAUDS"), F.sum("WON").alias("WON"))
    return totals.select("TEST_QUARTER", "CASES", "FRAUDS", F.try_divide("WON", F.col("FRAUDS") * (F.col("CASES") - F.col("FRAUDS"))).alias("WELL_RANKED"))


def fraud_model_backtest(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Score past cases as of their time, and write a report for each quarter to ``report_path``."""
    use_utc(spark)
    scored = stored(backtest(read_table(spark, tables_dir, INVESTIGATIONS), read_table(spark, tables_dir, CLAIMS)), "backtest")
    ranking_report(scored).write.parquet(report_path or fresh_dir(spark, "backtest_report"))
    return scored
