"""Readers and writers for input tables, text files, CSV outputs and stored tables."""
