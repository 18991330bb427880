"""Readers and writers: input tables, delivered files, the raw zone and published tables."""
