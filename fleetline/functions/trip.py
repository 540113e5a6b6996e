"""Trip arithmetic of the truck simulator, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel rate in litres per km at the two ends of its linear ramp (speed km/h, rate):
# flat at 0.01 up to 80 km/h, flat at 0.1 from 200 km/h.
FUEL_RATE_POINTS = ((80.0, 0.01), (200.0, 0.1))
TANK_CAPACITY = 600.0  # litres in a full tank
FAST_SPEED = 80.0  # km/h above which a reading counts as fast
SPEED_SCALE = 1.2  # factor of the scaled-speed output


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_distance(speed="engine_speed", elapsed="time_elapsed") -> Column:
    """Kilometres driven in one step: ``elapsed / 3600 * speed``."""
    return _col(elapsed) / F.lit(3600.0) * _col(speed)


def fuel_rate(speed="engine_speed", points=FUEL_RATE_POINTS) -> Column:
    """Litres per km, interpolated linearly between the points and flat outside them.

    ``when`` keeps a null speed null (``least``/``greatest`` would not).
    """
    (s0, r0), (s1, r1) = points
    rise = round(r1 - r0, 12)
    s = _col(speed)
    return (
        F.when(s <= F.lit(s0), F.lit(r0))
        .when(s >= F.lit(s1), F.lit(r1))
        .otherwise(F.lit(r0) + (s - F.lit(s0)) * F.lit(rise) / F.lit(s1 - s0))
    )


def step_fuel(speed="engine_speed", elapsed="time_elapsed", points=FUEL_RATE_POINTS) -> Column:
    """Litres burnt in one step: step distance times fuel rate."""
    return step_distance(speed, elapsed) * fuel_rate(speed, points)


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double half to even to ``digits`` places, as NumPy does: ``rint(x * 10^d) / 10^d``."""
    scale = 10.0**digits
    x = _col(c)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def scaled_speed(speed="engine_speed", factor: float = SPEED_SCALE) -> Column:
    """Speed times the scale factor (the output is named ``speed_doubled``)."""
    return _col(speed) * F.lit(factor)


def distance_speed_ratio(distance="distance_covered", speed="engine_speed") -> Column:
    """Distance over speed; null for a null input or a zero speed, never an error."""
    return F.try_divide(_col(distance), _col(speed))
