"""Batch jobs that read files or tables, apply operators, and safely commit their output."""
