"""Check optimizer inputs for feature leakage and invalid correlation or covariance matrices."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pandas_udf,
    sequence,
    stddev_samp,
    when,
)
from pyspark.sql.types import DoubleType

from tierfolio.domain import ASSETS
from tierfolio.functions.numeric import annualize
from tierfolio.operators.correlation import as_matrix
from tierfolio.operators.features import (
    BASELINE,
    HORIZON,
    LABEL,
    VOL_WINDOWS,
    is_complete,
)

EIGENVALUE_TOLERANCE = 1e-8
CORRELATION_DIAGONAL_TOLERANCE = 0.05
VARIANCE_TOLERANCE = 1e-8


def _is_close(actual_col: str, expected_col: str) -> Column:
    return (
        F.abs(col(actual_col) - col(expected_col)) <= F.abs(expected_col) * 1e-5 + 1e-8
    )


def audit_lookahead(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Recompute each complete row's baseline feature and label and compare with the stored values.

    The audit avoids sliding window frames to stay independent of the logic it checks. It numbers
    the returns, explodes each to the rows whose windows include it, and aggregates per target row.
    """
    row_number = F.row_number().over(Window.partitionBy("ticker").orderBy("price_date"))
    offsets = sequence(lit(1 - VOL_WINDOWS[0]), lit(HORIZON))
    exploded = panel.withColumn("number", row_number).withColumn(
        "offset", explode(offsets)
    )
    offset = col("offset")

    def date_at(row_offset: int) -> Column:
        return F.max(when(offset == row_offset, col("price_date")))

    def volatility(condition: Column) -> Column:
        return annualize(stddev_samp(when(condition, col("daily_return"))))

    expected = exploded.groupBy(
        "ticker", (col("number") - offset).alias("audited_row")
    ).agg(
        date_at(0).alias("price_date"),
        date_at(1 - VOL_WINDOWS[0]).alias("feature_start"),
        date_at(1).alias("label_start"),
        date_at(HORIZON).alias("label_end"),
        volatility(offset <= 0).alias(f"audited_{BASELINE}"),
        volatility(offset > 0).alias("audited_target"),
    )
    expected = expected.drop("audited_row")
    passed = (
        _is_close(BASELINE, f"audited_{BASELINE}")
        & _is_close(LABEL, "audited_target")
        & (col("label_start") > col("price_date"))
    )
    actual = features.where(is_complete()).select(
        "ticker", "price_date", BASELINE, LABEL
    )
    return actual.join(expected, ["ticker", "price_date"], "left").select(
        *expected.columns, coalesce(passed, lit(False)).alias("passed")
    )


@pandas_udf(DoubleType())
def _min_eigenvalue(matrices: pd.Series) -> pd.Series:
    stacked = np.array(matrices.tolist()).reshape(-1, len(ASSETS), len(ASSETS))
    return pd.Series(np.linalg.eigvalsh(stacked)[:, 0])


def check_matrices(covariances: DataFrame) -> DataFrame:
    """Check each date's matrices for valid diagonals, positive semi-definiteness and positive vols.

    A negative volatility flips the signs of covariances without failing the eigenvalue test, so
    non-positive volatilities are counted separately.
    """
    is_diagonal = col("ticker_i") == col("ticker_j")
    within_tolerance = (
        F.abs(col("correlation") - 1) <= CORRELATION_DIAGONAL_TOLERANCE
    ) & (F.abs(col("covariance") - col("vol_i") * col("vol_i")) <= VARIANCE_TOLERANCE)
    matrix_stats = covariances.groupBy("rebal_date").agg(
        _min_eigenvalue(as_matrix("correlation")).alias("min_eigen_corr"),
        _min_eigenvalue(as_matrix("covariance")).alias("min_eigen_cov"),
        bool_and(~is_diagonal | within_tolerance).alias("diagonal_ok"),
        count_if(is_diagonal & (col("vol_i") <= 0)).alias("n_nonpositive_vols"),
    )
    return matrix_stats.select(
        "rebal_date",
        "min_eigen_corr",
        "min_eigen_cov",
        "diagonal_ok",
        (least("min_eigen_corr", "min_eigen_cov") >= -EIGENVALUE_TOLERANCE).alias(
            "psd"
        ),
        "n_nonpositive_vols",
    )
