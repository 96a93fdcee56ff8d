"""Secrets in texts, with weak candidates confirmed by what stands near them.

Strong patterns (credential assignments, access identifiers, long hexadecimal runs) are always
reported.  Weak ones (account names, mixed tokens, addresses of services) are everyday text on
their own.  They are reported only where the parts of a usable credential come together: an
identifier or a service's address in the same scope as a secret.

A scope is a stretch of ``SCOPE`` characters; scopes overlap by half.  A part belongs to every scope
that it touches, however long it is.  Parts and scopes meet in an equi-join on the scope's number, so
that two parts with up to ``SCOPE / 2`` characters between them always share a scope, and no pairs of
parts are formed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from claimflow.session import stored

SCOPE = 400


@dataclass(frozen=True)
class Pattern:
    """``group`` of a match needs ``least`` characters, and something of each of ``holds``.  ``role``: what
    it is in a credential."""

    kind: str
    regex: str
    role: str
    group: int = 0
    least: int = 1
    weak: bool = False
    holds: tuple[str, ...] = ()


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "secret",
        group=2,
        least=6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    Pattern("hex", r"[0-9a-f]{24,}", "secret"),
    Pattern("account", r"\b(?i:user|username|login|account|client_id)\x20*[:=]\x20*[A-Za-z0-9_.@-]{3,}", "identifier", weak=True),
    Pattern("mixed", r"\b[A-Za-z0-9+/]{20,}", "secret", weak=True, holds=("[0-9]", "[A-Z]", "[a-z]")),
    Pattern("endpoint", r"\b(?:[a-z][a-z0-9+.-]*://[A-Za-z0-9._~:/@-]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?)", "endpoint", weak=True),
)
COMPLEMENTS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


def _matches(text, order: int, p: Pattern):
    """The pattern's matches in turn: the length of the gap before each, its own, and whether it counts."""
    regex = F.lit(p.regex)
    counts = lambda part: reduce(lambda ok, held: ok & part.rlike(held), p.holds, F.char_length(part) >= p.least)
    found = F.arrays_zip(
        F.split(text, p.regex).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(p.group)).alias("part"),
    )
    return F.when(
        text.rlike(p.regex),
        F.transform(
            found,
            lambda m, i: F.struct(
                F.lit(order).alias("kind"),
                i.alias("turn"),
                F.char_length(m["gap"]).alias("gap"),
                F.char_length(m["match"]).alias("length"),
                counts(m["part"]).alias("counts"),
            ),
        ),
    ).otherwise(F.array())


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: its key and ``spans``, an array of (start, order, end, kind, weak) by
    start and then by the order of ``PATTERNS``.

    Offsets count code points; the end is exclusive.  Matches of one kind are leftmost and do not
    overlap.  A null text counts as empty and has no spans.  Repeated keys keep a row each.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    read = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.concat(*[_matches(body, i, p) for i, p in enumerate(PATTERNS)]).alias("matches"),
        ),
        "secrets",
    )
    passed = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(
        W.partitionBy("row", "kind").orderBy("turn").rowsBetween(W.unboundedPreceding, 0)
    )
    names, roles, weak = ([getattr(p, x) for p in PATTERNS] for x in ("kind", "role", "weak"))
    of = lambda values: F.get(F.array(*map(F.lit, values)), F.col("kind"))
    parts = (
        read.select("row", F.explode("matches").alias("m"))
        .select("row", "m.*")
        .withColumn("end", passed)
        .filter("counts")
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", of(roles).alias("role"), of(weak).alias("weak"))
    )
    half = F.lit(scope // 2)
    placed = parts.withColumn("scope", F.explode(F.sequence(F.floor(F.col("start") / half) - 1, F.floor((F.col("end") - 1) / half))))
    holds = placed.groupBy("row", "scope").agg(
        *[F.max(F.col("role") == role).alias(role) for role in COMPLEMENTS]
    )
    complete = F.lit(False)
    for role, others in COMPLEMENTS.items():
        for other in others:
            complete = complete | ((F.col("role") == role) & F.col(other))
    confirmed = placed.filter("weak").join(holds, ["row", "scope"]).filter(complete).select("row", "kind", "start", "end", "weak").distinct()
    spans = (
        parts.filter(~F.col("weak"))
        .select("row", "kind", "start", "end", "weak")
        .unionByName(confirmed)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", F.col("kind").alias("order"), "end", of(names).alias("kind"), "weak"))).alias("spans"))
    )
    return (
        read.select("row", "key")
        .join(spans, "row", "left")
        .select(F.col("key").alias(key), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
    )
