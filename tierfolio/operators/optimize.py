"""Compute the minimum-variance portfolio for each tier and rebalance date."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, inline, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from tierfolio.kernels import min_variance
from tierfolio.operators.correlation import as_matrix
from tierfolio.operators.weights import ASSET_COLUMNS, PORTFOLIO_KEY
from tierfolio.runtime import spread

_SOLUTION_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in (*ASSET_COLUMNS, "variance")]
)


@arrow_udf(_SOLUTION_SCHEMA)
def _solve(matrices: pa.Array, lower: pa.Array, upper: pa.Array) -> pa.Array:
    def to_ndarray(list_array: pa.Array, *shape: int) -> np.ndarray:
        return list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)

    n_assets = len(ASSET_COLUMNS)
    covariance = to_ndarray(matrices, n_assets, n_assets)
    weights = min_variance.solve(
        covariance, to_ndarray(lower, n_assets), to_ndarray(upper, n_assets)
    )
    variance = np.einsum("ni,nij,nj->n", weights, covariance, weights)
    columns = [pa.array(column, from_pandas=True) for column in (*weights.T, variance)]
    return pa.StructArray.from_arrays(columns, _SOLUTION_SCHEMA.names)


def solve_min_variance_portfolios(
    covariances: DataFrame, limits: DataFrame
) -> DataFrame:
    """Optimize each feasible tier from `weights.build_tier_limits` for each date's covariances.

    Returns wide-format portfolios with their `variance`, which is null if the solver failed. The
    workload scales with the number of tiers, so tiers are distributed across the cluster and each
    task receives all the monthly matrices.
    """
    matrices = covariances.groupBy("rebal_date").agg(
        as_matrix("covariance").alias("matrix")
    )
    all_matrices = matrices.select(
        collect_list(struct("rebal_date", "matrix"))
    ).scalar()
    tiers = spread(
        limits.where("feasible").select("tier_key", "tier_name", "lower", "upper")
    )
    problems = tiers.withColumn("months", all_matrices).select(
        *tiers.columns, inline("months")
    )
    solutions = problems.withColumn("solution", _solve("matrix", "lower", "upper"))
    return solutions.select(*PORTFOLIO_KEY, "solution.*")
