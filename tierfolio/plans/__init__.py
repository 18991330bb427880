"""Batch jobs that read stored data, apply operators, write the results and report on them.

Every job is idempotent: it can be interrupted at any point and rerun to produce the same tables.
"""
