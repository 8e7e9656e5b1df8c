"""Unit conversions and the dashboard's comparison verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.config import DOLLARS_PER_GALLON, GALLONS_PER_LITER, NEUTRAL_CHANGE


def gallons(liters: Column) -> Column:
    """Liters to US gallons."""
    return liters * F.lit(GALLONS_PER_LITER)


def cost_usd(gallons_col: Column, rate: float = DOLLARS_PER_GALLON) -> Column:
    """Estimated cost of ``gallons_col`` at a flat rate; null stays null."""
    return gallons_col * F.lit(rate)


def comparison(value: Column, baseline: Column, neutral: float = NEUTRAL_CHANGE,
               decrease_is_positive: bool = False) -> tuple[Column, Column, Column]:
    """Relative change, direction and verdict of ``value`` against ``baseline``.

    No baseline gives no result; a zero baseline gives the verdict 'zero' with
    no change or direction.  Otherwise change = value / baseline - 1, the
    direction is 'up' when change >= 0, and the verdict is 'neutral' when
    abs(change) <= ``neutral``, else 'positive' for up and 'negative' for down
    (swapped when a decrease is good, as for water use).
    """
    change = F.when(baseline != 0, value / baseline - F.lit(1.0))
    direction = F.when(change >= 0, F.lit("up")).when(change < 0, F.lit("down"))
    good, bad = ("down", "up") if decrease_is_positive else ("up", "down")
    verdict = (F.when(baseline.isNull(), F.lit(None).cast("string"))
               .when(baseline == 0, F.lit("zero"))
               .when(F.abs(change) <= F.lit(neutral), F.lit("neutral"))
               .when(direction == good, F.lit("positive"))
               .when(direction == bad, F.lit("negative")))
    return change, direction, verdict
