"""Monthly factor returns and per-stock factor exposures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat,
    count,
    covar_pop,
    last_day,
    lit,
    month,
    product,
    when,
    year,
)

from tierfolio.functions.dates import date_key, parse_compact_date
from tierfolio.operators.dimensions import latest_snapshot

RISK_FACTORS = {"mkt_rf": "beta_mkt", "smb": "beta_smb", "hml": "beta_hml"}
FACTOR_COLUMNS = (*RISK_FACTORS, "rf")
# Sentinel that the publisher uses for missing values.
MISSING_VALUE_SENTINEL = -99.99
# Factors are treated as collinear when their correlation matrix determinant is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fact_factor_returns(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot's monthly rows, dated at month end. Values remain in percent."""
    month_end = last_day(parse_compact_date(concat("date", lit("01"))))
    latest_factors = latest_snapshot(snapshots).withColumn("month_end_date", month_end)
    return latest_factors.filter(col("month_end_date").isNotNull()).select(
        year("month_end_date").alias("year"),
        month("month_end_date").alias("month"),
        "month_end_date",
        date_key(col("month_end_date")).alias("date_key"),
        *FACTOR_COLUMNS,
    )


def _clean_monthly_factors(factors: DataFrame) -> DataFrame:
    """Drop rows with missing factors and average duplicates to get one row per month."""
    valid_factors = factors.replace(
        MISSING_VALUE_SENTINEL, None, list(FACTOR_COLUMNS)
    ).dropna(subset=FACTOR_COLUMNS)
    means = (avg(name).alias(name) for name in FACTOR_COLUMNS)
    return valid_factors.groupBy("month_end_date").agg(*means)


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def compute_factor_exposures(
    returns: DataFrame, factors: DataFrame, min_months: int = 12
) -> DataFrame:
    """Regress each ticker's monthly excess return, in percent, on market, size and value.

    The normal equations are built in a single aggregation and solved with Cramer's rule, which
    avoids collecting each ticker's rows. Coefficients are null when there is no unique solution.
    """
    monthly_returns = returns.groupBy(
        "ticker", last_day("price_date").alias("month_end_date")
    ).agg((product(col("daily_return") + 1) - 1).alias("monthly_return"))
    observations = monthly_returns.join(
        broadcast(_clean_monthly_factors(factors)), "month_end_date"
    ).withColumn("excess", col("monthly_return") * 100 - col("rf"))
    variables = (*RISK_FACTORS, "excess")
    moments = observations.groupBy("ticker").agg(
        count("*").alias("n_months"),
        *(avg(name).alias(name) for name in variables),
        *(
            covar_pop(x, y).alias(f"{x}_by_{y}")
            for x in variables
            for y in RISK_FACTORS
        ),
    )

    *gram, target = [[col(f"{x}_by_{y}") for y in RISK_FACTORS] for x in variables]
    determinant = _determinant(gram)
    is_full_rank = (
        determinant > gram[0][0] * gram[1][1] * gram[2][2] * _COLLINEARITY_TOLERANCE
    )
    betas = {
        beta: when(
            is_full_rank,
            _determinant([*gram[:k], target, *gram[k + 1 :]]) / determinant,
        )
        for k, beta in enumerate(RISK_FACTORS.values())
    }
    explained_return = sum(
        col(factor) * col(beta) for factor, beta in RISK_FACTORS.items()
    )
    return (
        moments.filter(col("n_months") >= min_months)
        .withColumns(betas)
        .select(
            "ticker",
            "n_months",
            (col("excess") - explained_return).alias("alpha"),
            *betas,
        )
    )
