"""Regression trees, stored as tables with one row per node."""
