"""Whole jobs over a folder of tables: read, compute, store, return."""
