"""Scalar rules of staging, loss and scoring, written as Spark Column expressions.

They compile into whole-stage generated code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provisio import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """A double with NaN turned into NULL, so that missing has one spelling."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), x)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is 0 or either side is NULL (no ANSI error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero (not banker's rounding)."""
    return F.round(_col(c), places)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stage_from_dpd(
    dpd: Column | str,
    prev_dpd: Column | str,
    impaired_dpd: int = C.IMPAIRED_DPD,
    watch_low: int = C.WATCH_DPD_LOW,
    jump: int = C.DPD_JUMP,
) -> Column:
    """IFRS 9 stage of one loan-month, first match wins.

    DPD above ``impaired_dpd`` is 3; DPD from ``watch_low`` to ``impaired_dpd``
    is 2; a rise of at least ``jump`` over the previous row is 2; anything else,
    including a NULL DPD or a NULL previous DPD, is 1.
    """
    d, p = _col(dpd), _col(prev_dpd)
    return (
        F.when(d > impaired_dpd, F.lit(3))
        .when(d.between(watch_low, impaired_dpd), F.lit(2))
        .when((d - p) >= jump, F.lit(2))
        .otherwise(F.lit(1))
        .cast("int")
    )


def stage_from_pd(pd_col: Column | str, stage3: float = C.PD_STAGE3, stage2: float = C.PD_STAGE2) -> Column:
    """Stage from PD alone: above ``stage3`` is 3, above ``stage2`` is 2, else 1."""
    p = _col(pd_col)
    return F.when(p > stage3, F.lit(3)).when(p > stage2, F.lit(2)).otherwise(F.lit(1)).cast("int")


def lgd_from_flag(
    flag: Column | str = C.REALTY_FLAG,
    yes: str = C.REALTY_YES,
    secured: float = C.LGD_SECURED,
    unsecured: float = C.LGD_UNSECURED,
) -> Column:
    """LGD from the real-estate flag: exact match on ``yes`` (case and spaces matter)."""
    return F.when(_col(flag) == F.lit(yes), F.lit(secured)).otherwise(F.lit(unsecured)).cast("double")


def horizon_pd(pd_col: Column | str, stage: Column | str, divisor: float = C.HORIZON_DIVISOR) -> Column:
    """The PD used for loss: 12-month (PD / divisor) in stage 1, lifetime PD otherwise."""
    p = _col(pd_col)
    return F.when(_col(stage) == 1, p / F.lit(divisor)).otherwise(p)


def ecl(pd_col: Column | str, lgd: Column | str, ead: Column | str, stage: Column | str,
        divisor: float = C.HORIZON_DIVISOR) -> Column:
    """Expected credit loss = horizon PD * LGD * EAD."""
    return horizon_pd(pd_col, stage, divisor) * _col(lgd) * _col(ead)


def stressed_pd(pd_col: Column | str, multiplier: Column | str | float) -> Column:
    """PD times a scenario multiplier, capped at 1; a NULL PD stays NULL."""
    p = _col(pd_col)
    m = F.lit(multiplier) if isinstance(multiplier, (int, float)) else _col(multiplier)
    return F.when(p.isNotNull(), F.least(p * m, F.lit(1.0)))


def scorecard_points(pd_col: Column | str, low: float = C.SCORE_MIN, span: float = C.SCORE_SPAN) -> Column:
    """Scorecard points, linear in PD: low + (1 - PD) * span."""
    return F.lit(low) + (F.lit(1.0) - _col(pd_col)) * F.lit(span)


def score_band(score: Column | str, bands=C.SCORE_BANDS, other: str = C.OUT_OF_RANGE_BAND) -> Column:
    """Named band of a score over closed ranges; gaps between ranges fall to ``other``."""
    s = _col(score)
    expr = None
    for low, high, label in bands:
        cond = s.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def psi_status(psi: Column | str, stable_below: float = C.PSI_STABLE_BELOW,
               monitor_below: float = C.PSI_MONITOR_BELOW) -> Column:
    """PSI label: below ``stable_below`` STABLE, below ``monitor_below`` MONITOR, else REVIEW NEEDED."""
    p = _col(psi)
    return (
        F.when(p < stable_below, F.lit(C.PSI_STABLE))
        .when(p < monitor_below, F.lit(C.PSI_MONITOR))
        .when(p.isNotNull(), F.lit(C.PSI_REVIEW))
    )
