"""Range checks and derived measurements for the accelerometer and distance sensor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
FUSED_AXES = ("accel_x", "accel_y", "accel_z")
MAX_ACCELERATION_G = 16
MAX_DISTANCE_MM = 4000


def axes_in_range() -> Column:
    """Check whether all three axes are within the sensor's range. NaN and saturated readings are invalid."""
    x, y, z = (
        F.col(axis).between(-MAX_ACCELERATION_G, MAX_ACCELERATION_G) for axis in AXES
    )
    return x & y & z


def distance_in_range() -> Column:
    """Check whether the distance is in range. NaN and the sentinel for a missing or distant echo are invalid."""
    return F.col("distancefromobject").between(0, MAX_DISTANCE_MM)


def squared_magnitude(axes: Sequence[str] = AXES) -> Column:
    x, y, z = map(F.col, axes)
    return x * x + y * y + z * z


def magnitude(axes: Sequence[str] = AXES) -> Column:
    """Return the Euclidean norm of the acceleration, which is independent of the phone's orientation."""
    return F.sqrt(squared_magnitude(axes))
