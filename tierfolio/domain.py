"""Assets, risk tiers and market conventions shared by all jobs."""

TRADING_DAYS_PER_YEAR = 252

# SPY is both the US equity holding and the benchmark. The funds hold bonds, international
# equity, gold and cash.
BENCHMARK = "SPY"
FUNDS = ("AGG", "VXUS", "GLD", "BIL")
ASSETS = (BENCHMARK, *FUNDS)

# Standard risk tiers, ordered from lowest to highest risk (tier keys 1 to 5).
TIER_NAMES = (
    "conservative",
    "moderate_conservative",
    "moderate",
    "moderate_aggressive",
    "aggressive",
)

# The benchmark is reported as a separate tier. Dashboards expect different labels for it in the
# daily curves and the summary metrics.
BENCHMARK_TIER_KEY = 0
BENCHMARK_CURVE_NAME = "SPY_benchmark"
BENCHMARK_METRICS_NAME = "SPY (benchmark)"

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
