"""What the deviation and velocity rules said when each claim first arrived.

Audits of past decisions, and models that learn from them, must not see later claims or corrections.
So each claim is compared with the versions of other claims that were the latest ones at its arrival.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.timecols import DAY, epoch_seconds
from claimflow.operators.claim_windows import FRAME_3D, FRAME_30D, window_signals
from claimflow.operators.instants import in_force, totals_by_then
from claimflow.operators.known_frames import sums_known
from claimflow.operators.versions import earliest_per_key, validity_intervals
from claimflow.session import stored, use_utc
from claimflow.sources.tables import CLAIMS, read_table

#: What is counted in the frames of a claim.
KNOWN = ("TRANSACTION_ID", "d30_rows", "d30_amt_count", "d30_amt_sum", "d3_rows")


def _earliest_known(changes: pd.DataFrame) -> pd.DataFrame:
    """From when on which day was the earliest one with known claims, for one type's days."""
    known, waiting, steps = set(), [], []
    for at, rows in changes.sort_values("AT").groupby("AT"):
        for day, is_known in zip(rows["DAY"], rows["IS_KNOWN"]):
            if is_known:
                known.add(day)
                heapq.heappush(waiting, day)
            else:
                known.discard(day)
        while waiting and waiting[0] not in known:
            heapq.heappop(waiting)
        first = waiting[0] if waiting else None
        if not steps or steps[-1][1] != first:
            steps.append((at, first))
    out = pd.DataFrame(steps, columns=["AT", "FIRST_DAY"]).astype({"FIRST_DAY": "Int64"})
    return out.assign(KIND=changes["KIND"].iloc[0])


def earliest_days(changes: DataFrame) -> DataFrame:
    """Per KIND, the earliest day of its known claims (FIRST_DAY, days since 1970) from each SINCE on.

    ``changes`` has a row with SIGN 1 or -1 for each claim version that became known or was replaced AT
    an instant.  Only the instants at which a day gets its first known claim or loses its last one go to
    a type's task: about one for each day, however many claims there are.
    """
    per_instant = changes.filter("DAY IS NOT NULL").groupBy("KIND", "DAY", F.unix_micros("AT").alias("AT")).agg(F.sum("SIGN").alias("SIGN"))
    known = F.expr("sum(SIGN) OVER (PARTITION BY KIND, DAY ORDER BY AT)")
    turns = per_instant.withColumn("KNOWN", known).filter("(KNOWN > 0) != (KNOWN - SIGN > 0)").select("KIND", "DAY", "AT", (F.col("KNOWN") > 0).alias("IS_KNOWN"))
    steps = turns.groupBy("KIND").applyInPandas(_earliest_known, "AT long, FIRST_DAY long, KIND string")
    return steps.select("KIND", F.timestamp_micros("AT").alias("SINCE"), "FIRST_DAY")


def _known_in_stretch(rows: pd.DataFrame) -> pd.DataFrame:
    """What the questions among ``rows`` ask about the changes among them."""
    asking = rows["TRANSACTION_ID"].notna()
    asked, changes = rows[asking], rows[~asking]
    at, t = asked["AT"].to_numpy(), asked["T"].to_numpy()
    values = changes[["SIGN", "AMOUNTS", "AMOUNT"]].to_numpy(np.int64).T
    known = lambda frame, values: sums_known(changes["AT"].to_numpy(), changes["T"].to_numpy(), values, at, t + frame[0], t + frame[1])
    month, days = known(FRAME_30D, values), known(FRAME_3D, values[:1])
    return pd.DataFrame(dict(zip(KNOWN, [asked["TRANSACTION_ID"].to_numpy(), *month, *days])))


def frames_known(first: DataFrame, changes: DataFrame) -> DataFrame:
    """Per claim of ``first`` with a time: rows and amounts in its frames, as known at its ARRIVED_AT.

    A task gets the claims of a type from 30 days at a time.  A frame reaches over two such stretches at most,
    so a claim asks in one or two of them.
    """
    (longest, latest), t = FRAME_30D, F.col("__t")
    stretch = lambda second: F.floor(second / F.lit(-longest))
    amount = F.coalesce(F.col("CLAIM_AMOUNT") * F.col("SIGN"), F.lit(0))
    amounts = F.when(F.col("CLAIM_AMOUNT").isNotNull(), F.col("SIGN")).otherwise(0)
    none = F.lit(0).cast("long")
    told = changes.filter(t.isNotNull()).select(
        "KIND", stretch(t).alias("STRETCH"), F.lit(None).cast("string").alias("TRANSACTION_ID"), F.unix_micros("AT").alias("AT"), t.alias("T"),
        F.col("SIGN").cast("long").alias("SIGN"), amounts.cast("long").alias("AMOUNTS"), amount.alias("AMOUNT"),
    )
    asked = first.filter(t.isNotNull()).select(
        "KIND", F.explode(F.array_distinct(F.array(stretch(t + longest), stretch(t + latest)))).alias("STRETCH"), "TRANSACTION_ID",
        F.unix_micros("ARRIVED_AT").alias("AT"), t.alias("T"), none.alias("SIGN"), none.alias("AMOUNTS"), none.alias("AMOUNT"),
    )
    schema = ", ".join(f"{c} {'long' if i else 'string'}" for i, c in enumerate(KNOWN))
    found = told.unionByName(asked).groupBy("KIND", "STRETCH").applyInPandas(_known_in_stretch, schema)
    return found.groupBy("TRANSACTION_ID").agg(*[F.sum(c).alias(c) for c in KNOWN[1:]])


def signals_at_arrival(claims: DataFrame) -> DataFrame:
    """One row per claim with the signals of its first version, from what was loaded up to then."""
    versions = claims.select(
        "TRANSACTION_ID",
        "LOADED_AT",
        # Never null, so that claims without a type find one another.
        F.coalesce(F.concat(F.lit("="), "INSURANCE_TYPE"), F.lit("")).alias("KIND"),
        "TXN_DATE_TIME",
        epoch_seconds(claims, "TXN_DATE_TIME").alias("__t"),
        "CLAIM_AMOUNT",
    )
    held = stored(validity_intervals(versions, "TRANSACTION_ID", "LOADED_AT", "SINCE", "UNTIL", "IS_CURRENT"), "claim_versions")

    turn = lambda at, sign: F.struct(F.col(at).alias("AT"), F.lit(sign).alias("SIGN"))
    changes = held.select("*", F.inline(F.array(turn("SINCE", 1), turn("UNTIL", -1)))).filter("AT IS NOT NULL")
    first = earliest_per_key(held, "TRANSACTION_ID", "SINCE").select("TRANSACTION_ID", F.col("SINCE").alias("ARRIVED_AT"), "KIND", "TXN_DATE_TIME", "__t", "CLAIM_AMOUNT")
    # A claim without a time is compared with the others without one.
    known = totals_by_then(first.filter("__t IS NULL"), changes.filter("__t IS NULL"), "KIND", "ARRIVED_AT", "AT", {"__null_time_rows": F.col("SIGN")})
    framed = first.filter("__t IS NOT NULL").join(frames_known(first, changes), "TRANSACTION_ID", "left").unionByName(known, allowMissingColumns=True)
    days = earliest_days(changes.withColumn("DAY", F.floor(F.col("__t") / DAY)))
    dated = in_force(framed, days, "KIND", "ARRIVED_AT", "SINCE").withColumn("__first_t", F.col("FIRST_DAY") * DAY)
    return window_signals(dated).select(
        "TRANSACTION_ID", "ARRIVED_AT", "BASELINE", "HISTORY_DAYS", "CLAIM_DEVIATION", "COUNT_30D", "COUNT_3D", "CLAIM_VELOCITY"
    )


def claim_signals_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deviation and velocity signals of each claim as it first arrived, without hindsight."""
    use_utc(spark)
    return signals_at_arrival(read_table(spark, tables_dir, CLAIMS))
