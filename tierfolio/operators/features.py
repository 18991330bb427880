"""Trailing volatility and momentum features, the forward-volatility label, and the time split.

Windows are measured in rows per ticker, not calendar days, and return null until they are full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    percentile,
    row_number,
    unix_date,
    when,
)

from tierfolio.functions.numeric import annualize
from tierfolio.operators.calendar import running_total
from tierfolio.operators.rolling import Span, with_rolling_stats

VOL_WINDOWS = (21, 63)
MOMENTUM_WINDOWS = (21, 63, 126)
HORIZON = 30

FEATURES = (*(f"vol_{n}" for n in VOL_WINDOWS), *(f"mom_{n}" for n in MOMENTUM_WINDOWS))
LABEL = f"target_fwd_vol_{HORIZON}"
# Naive baseline forecast: forward volatility equals trailing volatility.
BASELINE = FEATURES[0]
TRAIN_FRACTION = 0.8


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("price_date")


def add_vol_features(
    returns: DataFrame,
    vol_windows: Sequence[int] = VOL_WINDOWS,
    momentum_windows: Sequence[int] = MOMENTUM_WINDOWS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Add feature and label columns to non-null returns.

    `vol_n` is the annualized volatility and `mom_n` the compound return of the last n rows,
    including the current row. The label is the annualized volatility of the next `horizon` rows.
    """
    label_span = Span(horizon, ahead=horizon)
    spans = [*map(Span, vol_windows), *map(Span, momentum_windows), label_span]
    return with_rolling_stats(returns, spans).select(
        *returns.columns,
        *(
            annualize(Span(size).deviation()).alias(f"vol_{size}")
            for size in vol_windows
        ),
        *(
            Span(size).compound_return().alias(f"mom_{size}")
            for size in momentum_windows
        ),
        annualize(label_span.deviation()).alias(f"target_fwd_vol_{horizon}"),
    )


def label_end(horizon: int = HORIZON) -> Column:
    """Return the end date of a row's label window, or null if it is beyond the available data."""
    return lead("price_date", horizon).over(_ticker_window())


def has_features() -> Column:
    """Return whether all features are non-null, as required for prediction."""
    return sum(map(col, FEATURES)).isNotNull()


def is_complete() -> Column:
    """Return whether all features and the label are non-null, as required for training."""
    return has_features() & col(LABEL).isNotNull()


def assign_train_test_split(
    features: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return complete rows with `split` set to `train` through a cutoff date and `test` after it.

    The cutoff is the exact quantile of the row dates, computed from daily row counts.
    `features` is read twice.
    """
    complete_rows = features.filter(is_complete()).select(
        "ticker", "price_date", *FEATURES, LABEL
    )
    epoch_day = unix_date("price_date")
    daily_counts = complete_rows.groupBy("price_date").count()
    (cutoff,) = daily_counts.agg(
        percentile(epoch_day, train_fraction, col("count"))
    ).first()
    return complete_rows.withColumn(
        "split", when(epoch_day <= lit(cutoff), "train").otherwise("test")
    )


def compute_split_cutoff(
    returns: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Compute the train/test cutoff date and row counts without computing features.

    Whether a row would be complete depends only on its position in its ticker's history. Those
    rows are counted per day, and `cutoff_date` is the first day on which their cumulative share
    reaches `train_fraction`.
    """
    has_full_lookback = row_number().over(_ticker_window()) >= max(
        *VOL_WINDOWS, *MOMENTUM_WINDOWS
    )
    complete_rows = returns.withColumn(
        "complete", has_full_lookback & label_end().isNotNull()
    ).filter("complete")
    daily_counts = complete_rows.groupBy("price_date").count()
    daily_counts = daily_counts.select(
        "price_date",
        running_total(col("count")).alias("through"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    n_rows = coalesce(F.max("total"), lit(0))
    n_train = coalesce(F.min("through"), lit(0))
    return daily_counts.filter(col("through") >= col("total") * train_fraction).agg(
        n_rows.alias("n_rows"),
        F.min("price_date").alias("cutoff_date"),
        n_train.alias("n_train"),
        (n_rows - n_train).alias("n_test"),
    )
