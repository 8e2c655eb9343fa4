"""Power and cooling ratios used by every roll-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(a, F.nullif(b, F.lit(0.0)))


def pue(power: Column, cooling: Column) -> Column:
    """Power usage effectiveness from summed power and cooling: (P + C) / P."""
    return safe_divide(power + cooling, power)


def efficiency(power: Column, cooling: Column) -> Column:
    """Share of power left for IT load: (P - C) / P."""
    return safe_divide(power - cooling, power)


def it_load(power: Column, cooling: Column) -> Column:
    """IT load in kW: P - C."""
    return power - cooling


def rack_current(power_kw: Column, voltage_v: Column) -> Column:
    """Current in amperes a rack draws: kW x 1000 / volts, rounded to 2 places."""
    return F.round(safe_divide(power_kw * F.lit(1000.0), voltage_v), 2)
