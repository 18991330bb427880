"""Structured Streaming jobs.

These jobs use no watermarks: bars and corrections can arrive weeks late and must not be dropped.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
