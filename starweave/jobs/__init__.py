"""Batch jobs that take paths, write their results to storage and are safe to rerun."""
