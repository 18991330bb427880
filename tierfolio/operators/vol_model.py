"""A pooled volatility model fitted on the full training set across all tickers."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, pandas_udf, struct, xxhash64

from tierfolio.kernels.boosting import BoostingSettings, Trees
from tierfolio.operators.features import BASELINE, FEATURES, LABEL
from tierfolio.operators.tree_fitting import TREES_PER_PASS, fit_boosted_trees


@dataclass(frozen=True)
class VolatilityModel:
    """Forecasts the annualized volatility of the next 30 returns from `FEATURES`."""

    trees: Trees

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        settings: BoostingSettings = BoostingSettings(),
        trees_per_pass: int = TREES_PER_PASS,
    ) -> "VolatilityModel":
        """Fit on rows with no missing values. If there are no such rows, the model predicts 0."""
        row_hash = xxhash64("ticker", "price_date")
        return cls(
            fit_boosted_trees(
                train, FEATURES, LABEL, row_hash, settings, trees_per_pass
            )
        )

    def forecast(self) -> Column:
        """Return the prediction column for rows with all features. It is not floored at zero."""
        trees = self.trees

        @pandas_udf("double")
        def predict(features: pd.DataFrame) -> pd.Series:
            return pd.Series(trees.predict(np.ascontiguousarray(features)))

        return predict(struct(*FEATURES))

    def score(self, test: DataFrame) -> DataFrame:
        """Return the `target`, `baseline` and model `prediction` for each labelled row."""
        return test.select(
            "ticker",
            "price_date",
            col(LABEL).alias("target"),
            col(BASELINE).alias("baseline"),
            self.forecast().alias("prediction"),
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances as normalized split gain, in descending order.

        All features have equal importance if the trees have no splits.
        """
        gains = self.trees.gains if self.trees.gains.any() else np.ones(len(FEATURES))
        importances = zip(FEATURES, (gains / gains.sum()).tolist(), strict=True)
        return sorted(importances, key=lambda item: (-item[1], item[0]))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return feature importances as a DataFrame, with the 1-based rank in `place`."""
        importance_structs = (
            struct(lit(name).alias("feature"), lit(importance).alias("importance"))
            for name, importance in self.importances()
        )
        ranked = spark.tvf.posexplode(array(*importance_structs))
        return ranked.select("col.*", (col("pos") + 1).alias("place"))
