"""A release of claims and their fraud signals to analysts outside, without identities.

Ids become tokens: their HMAC-SHA256 under a secret key.  Equal ids keep equal tokens, in later releases
too, so claims can be followed, but nobody without the key can work out or confirm an id.  Tokens are made
inside tasks from a key that the function carries along: as a column expression the key would stand
in query plans and logs.  Customer profiles that fewer than a few customers share are blanked.
"""

from __future__ import annotations

import hmac
import os
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.timecols import month_start
from claimflow.operators import rules
from claimflow.operators.claim_windows import claim_window_features
from claimflow.operators.trailing import join_on_keys
from claimflow.plans.current import current_claims
from claimflow.session import fresh_dir, stored, stored_for_now, use_utc

KEY_VARIABLE = "CLAIMFLOW_SHARE_KEY"
LEAST_CUSTOMERS = 5
PROFILE = ["AGE_BAND", "STATE", "EMPLOYMENT_STATUS"]
#: What a release is made from.
READ = [
    "TRANSACTION_ID", "CUSTOMER_ID", "AGENT_ID", "TXN_DATE_TIME", "AGE", "STATE", "EMPLOYMENT_STATUS", "INSURANCE_TYPE",
    "CLAIM_AMOUNT", "CLAIM_STATUS", "INCIDENT_SEVERITY", "RISK_SEGMENTATION",
]


def share_key() -> bytes:
    """The secret in the environment variable CLAIMFLOW_SHARE_KEY.  Without one, a new random key, so that
    the release can't be linked with any other."""
    return os.environ.get(KEY_VARIABLE, "").encode() or secrets.token_bytes(32)


def tokens(ids: Column, key: bytes) -> Column:
    """A token of 64 hex digits for each text; null for null."""
    if len(key) < 16:
        raise ValueError("the secret key needs 16 bytes or more")

    @F.pandas_udf("string")
    def token(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: hmac.digest(key, text.encode(), "sha256").hex(), na_action="ignore")

    return token(ids)


def blank_rare_profiles(claims: DataFrame, least: int = LEAST_CUSTOMERS) -> DataFrame:
    """``claims`` with AGE_BAND, STATE and EMPLOYMENT_STATUS null where fewer than ``least`` customers share them."""
    customers = claims.filter(F.col("CUSTOMER_ID").isNotNull()).select(*PROFILE, "CUSTOMER_ID").distinct()
    common = stored(customers.groupBy(*PROFILE).count().filter(F.col("count") >= least).select(*PROFILE, F.lit(True).alias("__common")), "common_profiles")
    return join_on_keys(claims, common, PROFILE).withColumns({c: F.when(F.col("__common"), F.col(c)) for c in PROFILE}).drop("__common")


def deidentified(claims: DataFrame, key: bytes, least: int = LEAST_CUSTOMERS) -> DataFrame:
    """One row for each of ``claims``, which must be current, with nothing that names or singles out a person."""
    banded = claims.withColumn("AGE_BAND", (F.floor(F.col("AGE") / 10) * 10).cast("int"))
    return blank_rare_profiles(claim_window_features(banded), least).select(
        tokens(F.col("TRANSACTION_ID"), key).alias("CLAIM_TOKEN"),
        tokens(F.col("CUSTOMER_ID"), key).alias("CUSTOMER_TOKEN"),
        tokens(F.col("AGENT_ID"), key).alias("AGENT_TOKEN"),
        month_start("TXN_DATE_TIME").alias("CLAIM_MONTH"),
        *PROFILE,
        "INSURANCE_TYPE",
        "CLAIM_AMOUNT",
        "CLAIM_STATUS",
        "INCIDENT_SEVERITY",
        "CLAIM_DEVIATION",
        "CLAIM_VELOCITY",
        rules.suspicious().alias("SUSPICIOUS"),
    )


def claims_deidentified_share(spark: SparkSession, tables_dir: str, output_path: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write the release as Parquet and return it read back."""
    use_utc(spark)
    out = output_path or fresh_dir(spark, "claims_deidentified_share")
    # Windows, profiles and the release itself read the claims. They name customers, so they don't stay.
    with stored_for_now(current_claims(spark, tables_dir).select(*READ), "claims_to_release") as claims:
        released = deidentified(claims, key or share_key())
        # Tokens are hex digits, which take half the space in this format.
        released.write.mode("errorifexists").option("compression", "zstd").parquet(out)
    return spark.read.schema(released.schema).parquet(out)
