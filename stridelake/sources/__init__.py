"""Readers and writers for landing feeds, lake tables, the catalog and scratch space."""
