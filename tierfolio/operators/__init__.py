"""DataFrame-to-DataFrame transformations.

The number of tickers, runs, tiers and investors is unbounded, but the calendar is bounded, and the
operators rely on that. After deduplication, a ticker or tier has at most one row per day, so its
window partition is small, and a DataFrame with a few rows per day is safe to broadcast.
"""
