"""Column-to-Column building blocks of the loss model (all JVM-side expressions)."""

from provisio.functions.columns import (
    clean_double,
    ecl,
    horizon_pd,
    lgd_from_flag,
    psi_status,
    round_half_up,
    safe_divide,
    score_band,
    scorecard_points,
    stage_from_dpd,
    stage_from_pd,
    stressed_pd,
)

__all__ = [
    "clean_double",
    "ecl",
    "horizon_pd",
    "lgd_from_flag",
    "psi_status",
    "round_half_up",
    "safe_divide",
    "score_band",
    "scorecard_points",
    "stage_from_dpd",
    "stage_from_pd",
    "stressed_pd",
]
