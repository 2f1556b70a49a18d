"""A Spark lakehouse for a step trainer study that turns raw feeds into consent-filtered, fused sensor readings."""

__version__ = "0.1.0"
