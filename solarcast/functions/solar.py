"""Sun-position encoding, the night mask and quarter-hour energy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarcast.constants import SLOT_HOURS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def azimuth_sin(deg) -> Column:
    """Sine of an angle given in degrees; removes the jump at 360 degrees."""
    return F.sin(F.radians(_col(deg)))


def azimuth_cos(deg) -> Column:
    """Cosine of an angle given in degrees."""
    return F.cos(F.radians(_col(deg)))


def night_mask(prediction, elevation) -> Column:
    """0 where the sun is at or below the horizon; unchanged when elevation is NULL."""
    return F.when(_col(elevation) <= 0, F.lit(0.0)).otherwise(_col(prediction))


def slot_energy_kwh(power_w, slot_hours: float = SLOT_HOURS) -> Column:
    """Energy of one slot in kWh: negative power counts as 0, NULL stays NULL."""
    p = _col(power_w)
    return F.when(p < 0, F.lit(0.0)).otherwise(p) * F.lit(slot_hours) / F.lit(1000.0)


def sum_or_zero(c) -> Column:
    """Sum skipping NULLs, 0.0 when every value is NULL or there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
