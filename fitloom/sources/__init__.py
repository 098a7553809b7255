"""Readers and writers for input tables, raw files, job outputs and incremental tables."""
