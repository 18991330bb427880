"""Forecast volatility for the five assets, refitting the model at each rebalance date."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, unix_date

from tierfolio.domain import ASSETS
from tierfolio.functions.dates import date_array
from tierfolio.kernels.boosting import BoostingSettings, fit_trees
from tierfolio.operators.features import BASELINE, FEATURES, LABEL
from tierfolio.operators.schedule import get_training_rows
from tierfolio.runtime import task_count

# Assets forecast by the model. Trailing volatility performs better for bonds and cash.
MODELLED_ASSETS = ("SPY", "GLD", "VXUS")

_FORECAST_SCHEMA = (
    "rebal_date date, ticker string, vol_hat double, source string, n_train bigint"
)


def forecast_trailing_volatility(features: DataFrame) -> DataFrame:
    """Return the baseline forecast for every date, using `run_walk_forward`'s column names."""
    return features.select(
        col("price_date").alias("rebal_date"), "ticker", col(BASELINE).alias("vol_hat")
    )


def run_walk_forward(
    features: DataFrame,
    dates: Sequence[date],
    purge_labels: bool = False,
    modelled_assets: Sequence[str] = MODELLED_ASSETS,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Forecast `vol_hat` for each asset on each of `dates`, with its `source` and `n_train`.

    The fits are independent, so they run in parallel with one group per date. A group holds at
    most five rows per trading day, regardless of input size. Groups are assigned to partitions
    round-robin to limit skew, because later dates have more rows.
    """
    assets = features.where(col("ticker").isin(*ASSETS))
    exploded_dates = posexplode(date_array(sorted(dates))).alias("turn", "rebal_date")
    training = get_training_rows(assets, purge_labels)
    train_rows = training.select("*", exploded_dates).where("usable_from <= rebal_date")
    scoring_rows = (
        assets.drop(LABEL).select("*", exploded_dates).where("price_date = rebal_date")
    )
    combined = train_rows.unionByName(scoring_rows, allowMissingColumns=True).select(
        "turn", unix_date("price_date").alias("day"), "ticker", *FEATURES, LABEL
    )

    def fit_and_predict(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["day", "ticker"])
        train = group[group[LABEL].notna()]
        to_score = group[group[LABEL].isna()]
        trees = fit_trees(
            train[list(FEATURES)].to_numpy(), train[LABEL].to_numpy(), settings
        )
        is_modelled = to_score["ticker"].isin(modelled_assets)
        return pd.DataFrame(
            {
                "rebal_date": to_score["day"]
                .to_numpy()
                .astype("datetime64[D]")
                .tolist(),
                "ticker": to_score["ticker"].to_numpy(),
                "vol_hat": np.where(
                    is_modelled,
                    trees.predict(to_score[list(FEATURES)].to_numpy()),
                    to_score[BASELINE],
                ),
                "source": np.where(is_modelled, "ml", "baseline"),
                "n_train": len(train),
            }
        )

    partitioned = combined.repartitionById(task_count(features.sparkSession), "turn")
    return partitioned.groupBy("turn").applyInPandas(fit_and_predict, _FORECAST_SCHEMA)
