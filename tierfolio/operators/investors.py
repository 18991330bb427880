"""Score questionnaires, assign risk tiers, and join investors to their tier's portfolios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    expr,
    least,
    lit,
    when,
)

from tierfolio.domain import TIER_NAMES
from tierfolio.operators.weights import to_long

# Each answer's zero-based index is its point value.
RISK_REACTIONS = ("sell", "hold", "buy_more")
INCOME_STABILITIES = ("unstable", "stable", "very_secure")
# Minimum horizon, in whole years, for 1, 2 and 3 points.
HORIZON_THRESHOLDS = (3, 8, 16)
# Minimum total score for tiers 2, 3, 4 and 5.
TIER_THRESHOLDS = (2, 4, 5, 7)

# Suitability rules as (SQL condition, maximum allowed tier, note to record).
TIER_CAP_RULES = (
    ("horizon_years < 3", 1, "horizon<3yr->cap Conservative"),
    ("has_emergency_fund IS NOT TRUE", 2, "no e-fund->cap Mod-Conservative"),
    ("liquidity_event_1_5yr IS TRUE", 3, "liquidity event->cap Moderate"),
)


def _count_thresholds_met(value_col: str, thresholds: Sequence[int]) -> Column:
    return sum((col(value_col) >= threshold).cast("int") for threshold in thresholds)


def _answer_points(answer_col: str, choices: Sequence[str]) -> Column:
    return array_position(lit(list(choices)), col(answer_col)).cast("int") - 1


def _tier_name(tier: Column) -> Column:
    return element_at(lit(list(TIER_NAMES)), tier)


def _rejection_reason() -> Column:
    def is_invalid(answer_col: str, choices: Sequence[str]) -> Column:
        return col(answer_col).isNull() | ~col(answer_col).isin(*choices)

    return (
        when(col("horizon_years").isNull(), "no_horizon")
        .when(is_invalid("risk_reaction", RISK_REACTIONS), "unknown_risk_reaction")
        .when(
            is_invalid("income_stability", INCOME_STABILITIES),
            "unknown_income_stability",
        )
    )


def get_rejected_questionnaires(answers: DataFrame) -> DataFrame:
    """Return invalid questionnaires with a rejection `reason`. Answers are never imputed."""
    return answers.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def score_questionnaires(answers: DataFrame) -> DataFrame:
    """Return valid questionnaires with their total score and the corresponding tier."""
    points = (
        _count_thresholds_met("horizon_years", HORIZON_THRESHOLDS)
        + _answer_points("risk_reaction", RISK_REACTIONS)
        + _answer_points("income_stability", INCOME_STABILITIES)
    )
    tier = _count_thresholds_met("score_pts", TIER_THRESHOLDS) + 1
    scored = answers.filter(_rejection_reason().isNull()).withColumn(
        "score_pts", points
    )
    return scored.withColumns(
        {"scored_tier": tier, "scored_tier_name": _tier_name(tier)}
    )


def apply_tier_caps(scored: DataFrame) -> DataFrame:
    """Cap each tier by the strictest matching rule. Record all matching rules, binding or not."""
    tier = least(
        "scored_tier",
        *(when(expr(condition), cap) for condition, cap, _ in TIER_CAP_RULES)
    )
    notes = concat_ws(
        "; ", *(when(expr(condition), note) for condition, _, note in TIER_CAP_RULES)
    )
    return scored.withColumns(
        {
            "final_tier": tier,
            "final_tier_name": _tier_name(tier),
            "gates_applied": when(notes == "", "none").otherwise(notes),
        }
    )


def dim_user_profile(answers: DataFrame) -> DataFrame:
    """Return each valid questionnaire with its score, scored tier, final tier and tier cap notes."""
    return apply_tier_caps(score_questionnaires(answers))


def tier_moves(answers: DataFrame) -> DataFrame:
    """Count investors by scored tier, final tier and cap rules. Rejections count as tier 0."""
    group_cols = ("scored_tier", "final_tier", "gates_applied")
    rejected = get_rejected_questionnaires(answers).select(
        lit(0), lit(0), lit("rejected")
    )
    outcomes = dim_user_profile(answers).select(*group_cols).union(rejected)
    return outcomes.groupBy(*group_cols).agg(count("*").alias("n_investors"))


def _filter_standard_tiers(df: DataFrame) -> DataFrame:
    """Filter to the five tier names assignable to investors, so aggregates by name stay small."""
    standard_tiers = df.filter(col("tier_name").isin(*TIER_NAMES))
    return standard_tiers.withColumnRenamed("tier_name", "final_tier_name")


def compute_investor_allocations(
    profiles: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Join each investor to the mean weights of the wide-format `portfolios` for their tier name.

    `latest_weight` averages only each tier's latest portfolio. Allocations are broadcast to avoid
    shuffling `profiles`.
    """
    is_latest = col("rebal_date") == F.max("rebal_date").over(
        Window.partitionBy("tier_key")
    )
    allocations = (
        to_long(_filter_standard_tiers(portfolios).withColumn("newest", is_latest))
        .groupBy("final_tier_name", "ticker")
        .agg(
            avg("weight").alias("weight"),
            avg(when(col("newest"), col("weight"))).alias("latest_weight"),
        )
    )
    return profiles.join(broadcast(allocations), "final_tier_name").select(
        "persona_id", "final_tier_name", "ticker", "weight", "latest_weight"
    )


def weight_rows_per_investor(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Count long-format `weights` rows per investor, joined on tier name; 0 means no match."""
    counts = _filter_standard_tiers(weights).groupBy("final_tier_name").count()
    return profiles.join(broadcast(counts), "final_tier_name", "left").select(
        "persona_id",
        "label",
        "final_tier_name",
        coalesce("count", lit(0)).alias("n_weight_rows"),
    )
