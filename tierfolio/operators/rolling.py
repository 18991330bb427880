"""Rolling statistics of each ticker's returns, built from short blocks instead of sliding frames.

Spark recomputes a sliding frame for every row, so the cost grows with the frame length. Instead,
each block of rows is summarized by its mean, sum of squared deviations and growth factor, and
adjacent blocks are merged exactly (Chan, Golub and LeVeque, 1979). Three rows form a block of 3,
seven of those a block of 21, and six of those a block of 126, each using a few lags. Unlike with
running sums, an outlier or a return of -1 affects only the windows that contain it.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sqrt, try_divide

_STATS = ("mean", "squares", "growth")


class Span(NamedTuple):
    """A window frame of `rows` consecutive rows, ending `ahead` rows after the current row."""

    rows: int
    ahead: int = 0

    def column(self, stat: str) -> str:
        """Return the column name for one of the span's statistics."""
        return f"_{stat}_{self.rows}_{'plus' if self.ahead > 0 else 'less'}_{abs(self.ahead)}"

    def deviation(self) -> Column:
        """Compute the sample standard deviation of returns; null if the span is incomplete."""
        return sqrt(try_divide(self.column("squares"), lit(self.rows - 1)))

    def compound_return(self) -> Column:
        """Compute the compound return over the span; null if the span is incomplete."""
        return col(self.column("growth")) - 1

    def blocks(self, sizes: Collection[int]) -> Iterator["Span"]:
        """Split the span into blocks of the given sizes, using the largest that fit."""
        covered = 0
        for size in sorted(sizes, reverse=True):
            while covered + size <= self.rows:
                yield Span(size, self.ahead - covered)
                covered += size


def _pooled_stats_sql(span: Span, blocks: Sequence[Span]) -> list[str]:
    """Build SQL expressions that pool the statistics of `blocks` into those of `span`."""
    # Center on one block's mean so that constant returns give a deviation of exactly zero.
    reference_mean = blocks[0].column("mean")
    mean = span.column("mean")
    offsets = " + ".join(
        f"{b.rows} * ({b.column('mean')} - {reference_mean})" for b in blocks
    )
    sum_squares = " + ".join(
        f"{b.column('squares')} + {b.rows} * pow({b.column('mean')} - {mean}, 2)"
        for b in blocks
    )
    growth = " * ".join(b.column("growth") for b in blocks)
    return [
        f"{reference_mean} + ({offsets}) / {span.rows} AS {mean}",
        f"{sum_squares} AS {span.column('squares')}",
        f"{growth} AS {span.column('growth')}",
    ]


def _combine_blocks(
    df: DataFrame, spans: Collection[Span], sizes: Collection[int]
) -> DataFrame:
    """Add the statistics of `spans` by merging the precomputed trailing blocks of `sizes`."""
    computed = set(map(Span, sizes))
    blocks_by_span = {
        span: list(span.blocks(sizes)) for span in sorted(set(spans) - computed)
    }
    lag_exprs = [
        f"lead({Span(block.rows).column(stat)}, {block.ahead}) "
        f"OVER (PARTITION BY ticker ORDER BY price_date) AS {block.column(stat)}"
        for block in sorted(
            {block for blocks in blocks_by_span.values() for block in blocks} - computed
        )
        for stat in _STATS
    ]
    mean_exprs, output_exprs = [], []
    for span, blocks in blocks_by_span.items():
        if len(blocks) == 1:
            output_exprs += map(span.column, _STATS)
        else:
            mean, sum_squares, growth = _pooled_stats_sql(span, blocks)
            mean_exprs.append(mean)
            output_exprs += [span.column("mean"), sum_squares, growth]
    return (
        df.selectExpr("*", *lag_exprs)
        .selectExpr("*", *mean_exprs)
        .selectExpr(*df.columns, *output_exprs)
    )


def with_rolling_stats(returns: DataFrame, spans: Collection[Span]) -> DataFrame:
    """Add the statistic columns read by each span's methods. Daily returns must be non-null."""
    lengths = [span.rows for span in spans]
    single_row = Span(1)
    base_length = math.gcd(*lengths)
    min_length = min(lengths)
    df = returns.selectExpr(
        "*",
        f"daily_return AS {single_row.column('mean')}",
        f"0D AS {single_row.column('squares')}",
        f"1 + daily_return AS {single_row.column('growth')}",
    )
    df = _combine_blocks(df, [Span(base_length)], {1})
    df = _combine_blocks(df, [Span(min_length)], {1, base_length})
    return _combine_blocks(df, spans, {1, base_length, min_length})
