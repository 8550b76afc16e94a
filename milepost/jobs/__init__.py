"""Batch jobs that read from paths and write CSV outputs or tables."""
