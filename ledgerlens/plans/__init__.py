"""Composite analyses and the jobs that read tables, run operators and write results."""
