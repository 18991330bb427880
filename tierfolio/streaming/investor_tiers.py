"""Assign risk tiers to questionnaires as they arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierfolio.operators import investors
from tierfolio.sources.schemas import INPUT_TABLES, to_ddl
from tierfolio.streaming import runner

_QUESTIONNAIRE_SCHEMA = to_ddl(INPUT_TABLES["questionnaires"])
_SCHEMAS = {
    "profiles": (
        f"{_QUESTIONNAIRE_SCHEMA}, score_pts int, scored_tier int, scored_tier_name string, "
        "final_tier int, final_tier_name string, gates_applied string"
    ),
    "rejected": f"{_QUESTIONNAIRE_SCHEMA}, reason string",
    "moves": "scored_tier int, final_tier int, gates_applied string, n_investors bigint",
}


@dataclass(frozen=True)
class InvestorIntake:
    """Writes profiles, rejected records and tier move counts to `folder`. Scoring is stateless."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> runner.BatchTable:
        return runner.BatchTable(self.spark, f"{self.folder}/{name}", _SCHEMAS[name])

    def start(
        self, questionnaires_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that scores incoming questionnaires."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table("profiles").put(investors.dim_user_profile(batch_df), batch_id)
            self._table("rejected").put(
                investors.get_rejected_questionnaires(batch_df), batch_id
            )
            self._table("moves").put(investors.tier_moves(batch_df), batch_id)

        return runner.start(
            questionnaires_df,
            write_batch,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def profiles(self) -> DataFrame:
        """Return the profiles of all investors scored so far."""
        return self._table("profiles").read().drop("batch_id")

    def rejected(self) -> DataFrame:
        """Return the questionnaires that could not be scored, with the rejection reason."""
        return self._table("rejected").read().drop("batch_id")

    def tier_moves(self) -> DataFrame:
        """Sum investor counts across batches by scored tier, final tier and gates applied."""
        grouped_moves = (
            self._table("moves")
            .read()
            .groupBy("scored_tier", "final_tier", "gates_applied")
        )
        return grouped_moves.agg(F.sum("n_investors").alias("n_investors"))
