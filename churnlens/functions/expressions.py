"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_binary(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals as ``rint(x * 10^d) / 10^d``.

    The value is scaled in binary floating point first and the scaled value is
    rounded half to even, so 0.125 gives 0.12 and 1.015 gives 1.01 (the stored
    doubles lie just below the halves). This is what spreadsheet-style
    ``round`` on doubles yields in NumPy; Spark's ``round`` (half up on
    decimals) and ``bround`` (half even on decimals) differ on such values.
    """
    scale = float(10**digits)
    return F.rint(col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def qbucket(rank: Column | str, n: Column | str, k: int) -> Column:
    """Quantile bucket 1..k of rank ``rank`` (1-based) among ``n`` rows.

    Equal to cutting the ranks at the k-quantiles with linear interpolation and
    right-closed bins: ``max(1, floor(((r-1)k + n - 2) / (n-1)))``, and 1 when
    n = 1. For n = 7, k = 5 the buckets by rank are 1,1,2,3,4,5,5 (``ntile``
    would give 1,1,2,2,3,4,5).
    """
    r = col(rank).cast("long")
    nn = col(n).cast("long")
    raw = F.floor(((r - 1) * F.lit(k) + nn - 2) / (nn - 1))
    return F.when(nn <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw.cast("int"))).cast("int")


def qbucket_threshold(n: int, k: int, bucket: int) -> int:
    """Smallest rank whose ``qbucket`` is at least ``bucket`` (Python ints)."""
    if bucket <= 1:
        return 1
    if n <= 1:
        return n + 1
    # qbucket >= b  <=>  (r-1)k + n - 2 >= b(n-1)  <=>  r >= ceil((b(n-1) - n + 2) / k) + 1
    need = bucket * (n - 1) - n + 2
    return max(1, -(-need // k) + 1)


def earliest_known(column: str, at: str = "ingested_at") -> Column:
    """Aggregate: the value of ``column`` in the earliest row, by ``at``, that has one."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(at))).alias(column)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from date ``start`` to date ``end`` (negative if later)."""
    return F.datediff(col(end), col(start)).cast("long")


def date_lit(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    return F.concat(col(r).cast("string"), col(f).cast("string"), col(m).cast("string"))


def segment_expr(
    r: Column | str = "R_score",
    f: Column | str = "F_score",
    m: Column | str = "M_score",
    rules: tuple[C.SegmentRule, ...] = C.SEGMENT_RULES,
) -> Column:
    """First matching segment rule as one ``CASE WHEN`` chain."""
    r, f, m = col(r), col(f), col(m)
    expr = None
    for rule in rules:
        cond = F.lit(True)
        for c, (lo, hi) in ((r, rule.r), (f, rule.f), (m, rule.m)):
            if (lo, hi) != (1, 5):
                cond = cond & c.between(lo, hi)
        expr = F.when(cond, F.lit(rule.segment)) if expr is None else expr.when(cond, F.lit(rule.segment))
    return expr


def risk_tier_expr(
    p: Column | str = "churn_probability",
    high: float = C.DEFAULT.high_risk_threshold,
    medium: float = C.DEFAULT.medium_risk_threshold,
) -> Column:
    """High at or above ``high``, Medium at or above ``medium``, else Low.

    Null and NaN probabilities are Low (Spark orders NaN above every number,
    so NaN is tested first).
    """
    p = col(p)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit("Low"))
        .when(p >= F.lit(high), F.lit("High"))
        .when(p >= F.lit(medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def action_expr(tier: Column | str = "risk_tier", segment: Column | str = "segment") -> Column:
    """Recommended retention action: first match over (risk tier, segment)."""
    tier, segment = col(tier), col(segment)
    return (
        F.when((tier == "High") & segment.isin(*C.PRIORITY_SEGMENTS), F.lit(C.ACTION_PRIORITY_WIN_BACK))
        .when(tier == "High", F.lit(C.ACTION_TARGETED_DISCOUNT))
        .when(tier == "Medium", F.lit(C.ACTION_MONITOR))
        .when(F.coalesce(segment == "Champions", F.lit(False)), F.lit(C.ACTION_UPSELL))
        .otherwise(F.lit(C.ACTION_STANDARD))
    )


def value_tier_expr(bucket: Column | str) -> Column:
    """Name of spend quartile ``bucket`` (1..4)."""
    return F.element_at(F.array(*[F.lit(t) for t in C.VALUE_TIERS]), col(bucket).cast("int"))


def month_start(d: Column | str) -> Column:
    return F.trunc(col(d), "month")


_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def at_or_after_utc_midnight(ts: Column | str, d: Column | str, days_later: int = 0) -> Column:
    """True when ``ts`` is at or after UTC midnight of date ``d`` plus ``days_later``."""
    start = (F.unix_date(col(d)).cast("long") + F.lit(days_later)) * F.lit(_DAY_MICROS)
    return F.unix_micros(col(ts)) >= start
