"""Upsert a stream of overlapping, late and corrected bars into the price fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierfolio.operators import bars
from tierfolio.plans.price_store import PriceStore
from tierfolio.streaming import runner


def start_price_upsert(
    store: PriceStore,
    history_df: DataFrame,
    nightly_df: DataFrame,
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of `nightly_df` into `store`, initialized from `history_df` if new.

    The table is the only state. The merge is idempotent and ranks bars by load rather than arrival
    order, so replayed or out-of-order batches are safe.
    """
    if not store.exists():
        store.rebuild(bars.select_candidates(history_df, is_history=True))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(batch_df)

    return runner.start(
        bars.nightly_candidates(nightly_df),
        upsert_batch,
        checkpoint_location,
        trigger_interval,
    )
