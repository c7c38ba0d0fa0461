"""Data input and output: tables, feeds, sinks and working directories."""
