"""Fraud and pricing rules on claim rows.

Each rule has a Column builder (usable in any projection) and a DataFrame
transform that appends or replaces the column.  Thresholds, rates and column
names are parameters; the defaults are the business rules.  Conditions are
three-valued: a null input makes a flag 0 (the condition is not met).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Premium rates by insurance type: 10% off Mobile and Travel, 7% up Health and
# Property, 2% up Life and Motor.  Types are matched exactly.
PREMIUM_RATES: dict[str, float] = {
    "Mobile": 0.9,
    "Travel": 0.9,
    "Health": 1.07,
    "Property": 1.07,
    "Life": 1.02,
    "Motor": 1.02,
}


def flag(condition: Column) -> Column:
    """1 when the condition is true, else 0 (also when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def colocation(
    customer_state: str = "CUSTOMER_STATE",
    agent_state: str = "AGENT_STATE",
    incident_state: str = "INCIDENT_STATE",
) -> Column:
    """Customer, agent and incident in the same state (exact text)."""
    inc = F.col(incident_state)
    return flag((F.col(customer_state) == inc) & (F.col(agent_state) == inc))


def authority_needs_repair(
    authority: str = "AUTHORITY_CONTACTED", police_report: str = "POLICE_REPORT_AVAILABLE"
) -> Column:
    """A non-null authority other than Police although a police report exists."""
    a = F.col(authority)
    return a.isNotNull() & (a != F.lit("Police")) & (F.col(police_report) == 1)


def repaired_authority(
    authority: str = "AUTHORITY_CONTACTED", police_report: str = "POLICE_REPORT_AVAILABLE"
) -> Column:
    return F.when(authority_needs_repair(authority, police_report), F.lit("Police")).otherwise(
        F.col(authority)
    )


def repriced_premium(
    premium: str = "PREMIUM_AMOUNT",
    insurance_type: str = "INSURANCE_TYPE",
    rates: Mapping[str, float] = PREMIUM_RATES,
) -> Column:
    """Premium times its type's rate, rounded half-up to 2 places.

    Unlisted or null types keep the premium unchanged; a null premium stays null.
    """
    by_rate: dict[float, list[str]] = {}
    for name, rate in rates.items():
        by_rate.setdefault(float(rate), []).append(name)
    p = F.col(premium).cast("double")
    expr = None
    for rate, names in by_rate.items():
        cond = F.col(insurance_type).isin(names)
        value = F.round(p * F.lit(rate), 2)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return p if expr is None else expr.otherwise(p)


def discount_eligible(
    tenure: str = "TENURE",
    employment: str = "EMPLOYMENT_STATUS",
    family: str = "NO_OF_FAMILY_MEMBERS",
    min_tenure_exclusive: int = 60,
    min_family: int = 4,
) -> Column:
    return flag(
        (F.col(tenure) > min_tenure_exclusive)
        & (F.col(employment) == F.lit("N"))
        & (F.col(family) >= min_family)
    )


def suspicious(
    amount_threshold: int = 15000,
    inclusive: bool = False,
    status: str = "CLAIM_STATUS",
    risk: str = "RISK_SEGMENTATION",
    severity: str = "INCIDENT_SEVERITY",
    amount: str = "CLAIM_AMOUNT",
) -> Column:
    """Approved, high-risk, major-loss claims above the amount threshold."""
    amt = F.col(amount)
    over = amt >= amount_threshold if inclusive else amt > amount_threshold
    return flag(
        (F.col(status) == F.lit("A"))
        & (F.col(risk) == F.lit("H"))
        & (F.col(severity) == F.lit("Major Loss"))
        & over
    )


def with_colocation(df: DataFrame, name: str = "COLOCATION") -> DataFrame:
    return df.withColumn(name, colocation())


def with_authority_repair(df: DataFrame) -> DataFrame:
    """Replace AUTHORITY_CONTACTED in place (its position is kept)."""
    return df.withColumn("AUTHORITY_CONTACTED", repaired_authority())


def with_new_premium(df: DataFrame, name: str = "NEW_PREMIUM") -> DataFrame:
    return df.withColumn(name, repriced_premium())


def with_discount_eligibility(df: DataFrame, name: str = "ELIGIBLE_FOR_DISCOUNT") -> DataFrame:
    return df.withColumn(name, discount_eligible())


def with_suspicious(df: DataFrame, name: str = "SUSPICIOUS") -> DataFrame:
    return df.withColumn(name, suspicious())
