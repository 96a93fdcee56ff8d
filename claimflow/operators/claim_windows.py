"""Windowed claim signals: claim deviation and claim velocity.

For a claim at epoch second ``t`` within its group (by default the exact
INSURANCE_TYPE, null being one group):

* BASELINE: mean non-null CLAIM_AMOUNT of the group's claims in
  ``[t - 30 days, t - 1 day]``, rounded half-up to 2 places;
* HISTORY_DAYS: calendar days from the group's earliest claim to ``t``;
* RATIO: ``round(coalesce(BASELINE, 0) / CLAIM_AMOUNT, 2)``, null for a null
  or zero amount;
* CLAIM_DEVIATION: 1 when HISTORY_DAYS >= 30 and RATIO < 0.5, 0 when
  HISTORY_DAYS >= 30 and RATIO >= 0.5, else -1;
* COUNT_30D / COUNT_3D: the group's claims in ``[t - 30 days, t - 1 day]`` and
  ``[t - 3 days, t - 1 day]``; CLAIM_VELOCITY their ratio rounded to 2 places,
  null when COUNT_3D is 0.

Claims with a null time are a frame of their own: both counts are the number
of the group's claims with a null time (so the velocity is 1.0), and the
deviation inputs are null (flag -1).

Claims are first counted and summed per ``(group, t)`` into a small table in the
shared folder.  All frames come from one bucketed window over it, joined back on
``(group, t)``, and so does the earliest time per group, which Spark broadcasts
when its runtime size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.timecols import DAY, epoch_seconds
from claimflow.operators.trailing import frame_sums, join_on_keys, preaggregate
from claimflow.session import stored

FRAME_30D = (-30 * DAY, -DAY)
FRAME_3D = (-3 * DAY, -DAY)


def group_history(
    claims: DataFrame, group: Sequence[str] = ("INSURANCE_TYPE",), time_col: str = "TXN_DATE_TIME"
) -> DataFrame:
    """Per group: the earliest claim second and the number of null-time claims."""
    t = epoch_seconds(claims, time_col)
    return claims.groupBy(*group).agg(
        F.min(t).alias("__first_t"),
        F.count_if(t.isNull()).alias("__null_time_rows"),
    )


def claim_window_features(
    claims: DataFrame,
    group: Sequence[str] = ("INSURANCE_TYPE",),
    time_col: str = "TXN_DATE_TIME",
    amount_col: str = "CLAIM_AMOUNT",
    history_days: int = 30,
    deviation_ratio: float = 0.5,
    context: DataFrame | None = None,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Append BASELINE, HISTORY_DAYS, RATIO, CLAIM_DEVIATION, COUNT_30D,
    COUNT_3D and CLAIM_VELOCITY to every claim row (one row out per row in).

    By default the frames and group history come from ``claims`` itself.  An
    incremental refresh passes ``context`` (claims whose times fill the frames
    of ``claims``) and ``per_group`` (``group_history`` of all claims).
    """
    group = list(group)
    t = "__t"
    base = claims.withColumn(t, epoch_seconds(claims, time_col))
    source = base if context is None else context.withColumn(t, epoch_seconds(context, time_col))
    # Written once: the frames and the history both come from it, not from the claims.
    pre = stored(preaggregate(source, group, t, {"amt": F.col(amount_col).cast("long")}), "claims_per_second")
    frames = frame_sums(pre, group, t, {"d30": FRAME_30D, "d3": FRAME_3D}, ["amt"])
    if per_group is None:
        per_group = pre.groupBy(*group).agg(
            F.min(t).alias("__first_t"),
            F.sum(F.when(F.col(t).isNull(), F.col("__rows")).otherwise(F.lit(0))).alias("__null_time_rows"),
        )
    joined = join_on_keys(join_on_keys(base, frames, [*group, t]), per_group, group)
    return window_signals(joined, time_col, amount_col, history_days, deviation_ratio)


def window_signals(
    joined: DataFrame,
    time_col: str = "TXN_DATE_TIME",
    amount_col: str = "CLAIM_AMOUNT",
    history_days: int = 30,
    deviation_ratio: float = 0.5,
) -> DataFrame:
    """The signals from each claim's second ``__t``, its frames' rows and sums (``d30_``, ``d3_``) and its
    group's ``__first_t`` and ``__null_time_rows``, all of which are dropped."""
    has_time = F.col("__t").isNotNull()
    baseline = F.round(F.try_divide(F.col("d30_amt_sum"), F.col("d30_amt_count")), 2)
    history = F.datediff(F.to_date(F.col(time_col)), F.to_date(F.timestamp_seconds("__first_t")))
    amount = F.col(amount_col).cast("double")
    c30 = F.when(has_time, F.coalesce("d30_rows", F.lit(0))).otherwise(F.col("__null_time_rows"))
    c3 = F.when(has_time, F.coalesce("d3_rows", F.lit(0))).otherwise(F.col("__null_time_rows"))
    out = (
        joined.withColumn("BASELINE", F.when(has_time, baseline))
        .withColumn("HISTORY_DAYS", F.when(has_time, history).cast("int"))
        .withColumn(
            "RATIO",
            F.when(
                has_time,
                F.round(F.try_divide(F.coalesce(F.col("BASELINE"), F.lit(0.0)), amount), 2),
            ),
        )
        .withColumn(
            "CLAIM_DEVIATION",
            F.when(
                (F.col("HISTORY_DAYS") >= history_days) & (F.col("RATIO") < deviation_ratio), 1
            )
            .when((F.col("HISTORY_DAYS") >= history_days) & (F.col("RATIO") >= deviation_ratio), 0)
            .otherwise(-1)
            .cast("int"),
        )
        .withColumn("COUNT_30D", c30.cast("long"))
        .withColumn("COUNT_3D", c3.cast("long"))
        .withColumn("CLAIM_VELOCITY", F.round(F.try_divide(F.col("COUNT_30D"), F.col("COUNT_3D")), 2))
    )
    helper = [c for c in out.columns if c.startswith("__") or c.startswith("d30_") or c.startswith("d3_")]
    return out.drop(*helper)
