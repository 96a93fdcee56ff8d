"""Learned fraud scoring and amount/timing anomaly clusters (Spark ML).

Features per current claim come from the claim itself, the customer's claim
history, the handling agent and the rule flags (suspicious, colocation,
claim deviation, discount eligibility, claim velocity).  Labels are closed
investigations (fraud when any case on the claim found FRAUD).  Estimators
are Spark ML pipelines, so training and scoring run distributed; the fitted
pipeline is saved and can be loaded to score later batches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.current import current_claims, current_claims_of
from claimflow.plans.investigations import claim_labels, claims_with_rule_flags
from claimflow.plans.reports import clean_insurance_type
from claimflow.session import fresh_dir, join_path, stored, use_utc
from claimflow.sources.tables import AGENTS, CLAIMS, INVESTIGATIONS, read_table

CATEGORICAL = (
    "TYPE",
    "RISK_SEGMENTATION",
    "INCIDENT_SEVERITY",
    "CLAIM_STATUS",
    "AUTHORITY_CONTACTED",
    "EMPLOYMENT_STATUS",
)
NUMERIC = (
    "LOG_CLAIM_AMOUNT",
    "LOG_PREMIUM",
    "AGE",
    "TENURE",
    "NO_OF_FAMILY_MEMBERS",
    "POLICE_REPORT_AVAILABLE",
    "ANY_INJURY",
    "INCIDENT_HOUR_OF_THE_DAY",
    "SUSPICIOUS",
    "COLOCATION",
    "CLAIM_DEVIATION",
    "ELIGIBLE_FOR_DISCOUNT",
    "CLAIM_VELOCITY",
    "CUSTOMER_CLAIMS",
    "CUSTOMER_TYPES",
    "AGENT_CLAIMS",
    "AGENT_TENURE_DAYS",
)
#: What the features take from a claim.
CLAIM_COLUMNS = (
    "TRANSACTION_ID",
    "CUSTOMER_ID",
    "AGENT_ID",
    "INSURANCE_TYPE",
    "TXN_DATE_TIME",
    "CLAIM_AMOUNT",
    "PREMIUM_AMOUNT",
    "STATE",
    "INCIDENT_STATE",
    "RISK_SEGMENTATION",
    "INCIDENT_SEVERITY",
    "CLAIM_STATUS",
    "AUTHORITY_CONTACTED",
    "EMPLOYMENT_STATUS",
    "AGE",
    "TENURE",
    "NO_OF_FAMILY_MEMBERS",
    "POLICE_REPORT_AVAILABLE",
    "ANY_INJURY",
    "INCIDENT_HOUR_OF_THE_DAY",
)


def claim_features(spark: SparkSession, tables_dir: str, only: DataFrame | None = None) -> DataFrame:
    """One feature row per current claim (nulls filled, categories cleaned).

    With ``only``, just for the claims with its TRANSACTION_IDs; what is counted is counted over all claims.
    """
    # Stored, since the flags, their windows and both counts all read the current claims.
    claims = stored(current_claims(spark, tables_dir).select(*CLAIM_COLUMNS), "feature_claims")
    flagged = claims_with_rule_flags(spark, tables_dir, claims, only)
    customers = claims.groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("CUSTOMER_CLAIMS"), F.countDistinct("INSURANCE_TYPE").alias("CUSTOMER_TYPES")
    )
    agents = claims.groupBy("AGENT_ID").agg(F.count(F.lit(1)).alias("AGENT_CLAIMS"))
    joining = (
        read_table(spark, tables_dir, AGENTS)
        .groupBy("AGENT_ID")
        .agg(F.min("DATE_OF_JOINING").alias("__joined"))
    )
    rows = (
        flagged.join(stored(customers, "customer_features"), "CUSTOMER_ID", "left")
        .join(stored(agents.join(joining, "AGENT_ID", "left"), "agent_features"), "AGENT_ID", "left")
        .withColumn("TYPE", clean_insurance_type())
        .withColumn("LOG_CLAIM_AMOUNT", F.log1p(F.greatest(F.col("CLAIM_AMOUNT").cast("double"), F.lit(0.0))))
        .withColumn("LOG_PREMIUM", F.log1p(F.greatest(F.col("PREMIUM_AMOUNT"), F.lit(0.0))))
        .withColumn("AGENT_TENURE_DAYS", F.datediff(F.to_date("TXN_DATE_TIME"), F.col("__joined")))
    )
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    filled.update({c: F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORICAL})
    return rows.withColumns(filled).select("TRANSACTION_ID", *CATEGORICAL, *NUMERIC)


def _feature_stages() -> list:
    indexers = [
        StringIndexer(
            inputCols=list(CATEGORICAL), outputCols=[f"{c}_IDX" for c in CATEGORICAL], handleInvalid="keep"
        )
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_IDX" for c in CATEGORICAL], outputCols=[f"{c}_VEC" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_VEC" for c in CATEGORICAL]], outputCol="RAW_FEATURES")
    scaler = StandardScaler(inputCol="RAW_FEATURES", outputCol="FEATURES", withMean=False, withStd=True)
    return [*indexers, encoder, assembler, scaler]


def train_fraud_model(
    spark: SparkSession,
    tables_dir: str,
    model_path: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    features: DataFrame | None = None,
) -> DataFrame:
    """Fit the pipeline on labeled claims, save it, report held-out quality.

    ``features`` (from ``claim_features``) may be passed in when the caller
    has already computed them.
    """
    labels = claim_labels(read_table(spark, tables_dir, INVESTIGATIONS)).select(
        "TRANSACTION_ID", F.col("IS_FRAUD").cast("double").alias("LABEL")
    )
    features = claim_features(spark, tables_dir, labels) if features is None else features
    # Written once to the shared checkpoint folder: every pipeline stage reads
    # it instead of recomputing the windowed features.
    labeled = features.join(labels, "TRANSACTION_ID", "inner").checkpoint(eager=True)
    train, test = labeled.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    lr = LogisticRegression(featuresCol="FEATURES", labelCol="LABEL", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(train)
    model.write().overwrite().save(model_path)
    scored = model.transform(test)
    roc = BinaryClassificationEvaluator(labelCol="LABEL", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    pr = BinaryClassificationEvaluator(labelCol="LABEL", rawPredictionCol="rawPrediction", metricName="areaUnderPR")
    rule = BinaryClassificationEvaluator(labelCol="LABEL", rawPredictionCol="SUSPICIOUS", metricName="areaUnderROC")
    counts = labeled.agg(F.count(F.lit(1)).alias("n"), F.avg("LABEL").alias("rate")).first()
    metrics = [
        (
            model_path,
            int(counts["n"]),
            int(scored.count()),
            float(counts["rate"] or 0.0),
            float(roc.evaluate(scored)),
            float(pr.evaluate(scored)),
            float(rule.evaluate(scored)),
        )
    ]
    return spark.createDataFrame(
        metrics,
        "MODEL_PATH string, LABELED_CLAIMS long, TEST_CLAIMS long, FRAUD_RATE double, "
        "TEST_AUC_ROC double, TEST_AUC_PR double, RULE_AUC_ROC double",
    )


def fraud_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    use_utc(spark)
    return train_fraud_model(spark, tables_dir, model_path or join_path(fresh_dir(spark, "fraud_model"), "model"))


def score_claims(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("TRANSACTION_ID", vector_to_array("probability")[1].alias("FRAUD_SCORE"))


def fraud_score_batch(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Score every current claim and write the scores.

    Uses the saved pipeline at ``model_path``; without one, a model is trained
    first from the closed investigations.
    """
    use_utc(spark)
    root = fresh_dir(spark, "fraud_score_batch")
    # Features of every current claim, computed once for training and scoring.
    features = stored(claim_features(spark, tables_dir), "claim_features")
    if model_path is None:
        model_path = join_path(root, "model")
        train_fraud_model(spark, tables_dir, model_path, features=features)
    scores = score_claims(PipelineModel.load(model_path), features)
    out = output_dir or join_path(root, "scores")
    scores.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# --- anomaly clusters -------------------------------------------------------------

#: Deliveries per task, since clustering keeps each task's claims in memory and reads them many times.
CLUSTERED_PER_TASK = 200_000


def claim_amount_anomaly_clusters(
    spark: SparkSession, tables_dir: str, k: int = 8, anomaly_quantile: float = 0.99, seed: int = 7
) -> DataFrame:
    """Cluster claims by amount, premium, type and timing; flag outliers.

    Features: log amount, log premium, cleaned type (one-hot), hour of day and
    day of week on the unit circle, and days from claim to load.  K-means
    (k-means|| initialisation) groups them; a claim is anomalous when its
    distance to the nearest centre exceeds the ``anomaly_quantile`` of all
    distances (an approximate quantile, one pass).
    """
    use_utc(spark)
    deliveries = read_table(spark, tables_dir, CLAIMS)
    tasks = deliveries.count() // CLUSTERED_PER_TASK + 1
    # Dealt by id, as finding the current version needs it: no other shuffle follows.
    claims = current_claims_of(deliveries.repartition(tasks, "TRANSACTION_ID"))
    hour = F.hour("TXN_DATE_TIME").cast("double")
    dow = F.dayofweek("TXN_DATE_TIME").cast("double")
    two_pi = 6.283185307179586
    prepared = claims.select(
        "TRANSACTION_ID",
        F.coalesce(clean_insurance_type(), F.lit("(missing)")).alias("TYPE"),
        F.coalesce(F.log1p(F.greatest(F.col("CLAIM_AMOUNT").cast("double"), F.lit(0.0))), F.lit(0.0)).alias("LOG_AMOUNT"),
        F.coalesce(F.log1p(F.greatest(F.col("PREMIUM_AMOUNT"), F.lit(0.0))), F.lit(0.0)).alias("LOG_PREMIUM"),
        F.coalesce(F.sin(hour * two_pi / 24), F.lit(0.0)).alias("HOUR_SIN"),
        F.coalesce(F.cos(hour * two_pi / 24), F.lit(0.0)).alias("HOUR_COS"),
        F.coalesce(F.sin(dow * two_pi / 7), F.lit(0.0)).alias("DOW_SIN"),
        F.coalesce(F.cos(dow * two_pi / 7), F.lit(0.0)).alias("DOW_COS"),
        F.coalesce(F.datediff(F.to_date("LOADED_AT"), F.to_date("TXN_DATE_TIME")).cast("double"), F.lit(0.0)).alias(
            "LOAD_DELAY_DAYS"
        ),
    )
    numeric = ["LOG_AMOUNT", "LOG_PREMIUM", "HOUR_SIN", "HOUR_COS", "DOW_SIN", "DOW_COS", "LOAD_DELAY_DAYS"]
    stages = [
        StringIndexer(inputCol="TYPE", outputCol="TYPE_IDX", handleInvalid="keep"),
        OneHotEncoder(inputCols=["TYPE_IDX"], outputCols=["TYPE_VEC"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "TYPE_VEC"], outputCol="RAW_FEATURES"),
        StandardScaler(inputCol="RAW_FEATURES", outputCol="FEATURES", withMean=True, withStd=True),
        KMeans(featuresCol="FEATURES", predictionCol="CLUSTER", k=k, seed=seed, maxIter=30),
    ]
    prepared = prepared.checkpoint(eager=True)
    model = Pipeline(stages=stages).fit(prepared)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(prepared)
    center_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("FEATURES")
    dist = F.sqrt(
        F.aggregate(
            F.arrays_zip(feats.alias("x"), F.element_at(center_arrays, F.col("CLUSTER") + 1).alias("c")),
            F.lit(0.0),
            lambda acc, p: acc + (p["x"] - p["c"]) * (p["x"] - p["c"]),
        )
    )
    with_dist = scored.select("TRANSACTION_ID", "CLUSTER", dist.alias("DISTANCE")).checkpoint(eager=True)
    # One number (a distributed approximate quantile) comes back to the driver.
    threshold = with_dist.agg(F.percentile_approx("DISTANCE", anomaly_quantile, 10000)).first()[0]
    return with_dist.select(
        "TRANSACTION_ID",
        F.col("CLUSTER").cast("int"),
        "DISTANCE",
        (F.col("DISTANCE") > F.lit(threshold)).alias("IS_ANOMALY"),
    )


def fraud_score_deciles(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fraud rate of closed investigations per decile of the learned score.

    Cut points are nine approximate quantiles of the scores of all current
    claims (nine numbers reach the driver); each labeled claim falls into one
    decile (1 = lowest scores).  A calibrated score shows rising fraud rates.
    """
    from pyspark.ml.feature import Bucketizer

    use_utc(spark)
    scores = fraud_score_batch(spark, tables_dir, model_path)
    cuts = scores.agg(F.percentile_approx("FRAUD_SCORE", [i / 10 for i in range(1, 10)], 10000)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    labels = claim_labels(read_table(spark, tables_dir, INVESTIGATIONS))
    labeled = scores.join(labels, "TRANSACTION_ID", "inner")
    bucketed = Bucketizer(splits=splits, inputCol="FRAUD_SCORE", outputCol="__bucket").transform(labeled)
    return (
        bucketed.groupBy((F.col("__bucket").cast("int") + 1).alias("DECILE"))
        .agg(
            F.count(F.lit(1)).alias("LABELED_CLAIMS"),
            F.count_if("IS_FRAUD").alias("FRAUD_CLAIMS"),
            F.min("FRAUD_SCORE").alias("MIN_SCORE"),
            F.max("FRAUD_SCORE").alias("MAX_SCORE"),
        )
        .withColumn("FRAUD_RATE", F.col("FRAUD_CLAIMS") / F.col("LABELED_CLAIMS"))
    )
