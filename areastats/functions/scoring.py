"""Goalpost scaling and the composite development index.

The index combines health (life expectancy), education (attainment and
enrollment) and income (median earnings) sub-scores on a 0-10 scale.  Scores
are not clamped: values outside the goalposts fall below 0 or above 10.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastats.functions.values import col, safe_log10


@dataclass(frozen=True)
class Goalposts:
    """Fixed bounds of the index.  Income bounds are in 2019 dollars."""

    life_low: float = 66.0
    life_high: float = 90.0
    attainment_low: float = 0.5
    attainment_high: float = 2.0
    enroll_low: float = 60.0
    enroll_high: float = 95.0
    earnings_low: float = 17234.09
    earnings_high: float = 72914.0


def goalpost_scale(x: str | Column, low: float, high: float) -> Column:
    """(x - low) / (high - low) * 10, unclamped."""
    return (col(x) - F.lit(low)) / F.lit(high - low) * F.lit(10.0)


def log_goalpost_scale(x: str | Column, low: float, high: float) -> Column:
    """Goalpost scale of log10(x); NULL for non-positive x."""
    lo, hi = math.log10(low), math.log10(high)
    return (safe_log10(x) - F.lit(lo)) / F.lit(hi - lo) * F.lit(10.0)


def development_scores(life_exp: str | Column, hs_grad: str | Column,
                       bac_deg: str | Column, grad_deg: str | Column,
                       school_enroll: str | Column, pers_earn: str | Column,
                       goalposts: Goalposts = Goalposts()) -> dict[str, Column]:
    """Sub-scores and index; percents are 0-100, enrollment already rounded."""
    g = goalposts
    attainment_share = (col(hs_grad) / F.lit(100.0) + col(bac_deg) / F.lit(100.0)
                        + col(grad_deg) / F.lit(100.0))
    health = goalpost_scale(life_exp, g.life_low, g.life_high)
    attainment = goalpost_scale(attainment_share, g.attainment_low, g.attainment_high)
    enroll = goalpost_scale(school_enroll, g.enroll_low, g.enroll_high)
    education = F.lit(2.0) * attainment / F.lit(3.0) + enroll / F.lit(3.0)
    income = log_goalpost_scale(pers_earn, g.earnings_low, g.earnings_high)
    index = (health + education + income) / F.lit(3.0)
    return {
        "ahdi_health": health,
        "ahdi_ed_attainment": attainment,
        "ahdi_ed_enroll": enroll,
        "ahdi_ed": education,
        "ahdi_income": income,
        "ahdi": index,
    }
