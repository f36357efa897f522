"""Whole jobs that read inputs, run operators and write reports."""
