"""Audit reports on landing data, rows rejected by each zone, and sensor fusion quality."""
