"""Value at risk by historical simulation, applying each past day's returns to current holdings.

A holding's missing returns are imputed with the market return. A position's loss is therefore its
exposure times the market decline, minus an *excess* P&L that comes only from its own bars. Excess
P&L is additive from holdings to sectors to the portfolio, so only those values are shuffled, never
the full cross product of holdings and days.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    inline,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from marketmart.model.adjustments import with_adjustment_factors
from marketmart.model.star import coalesce_unknown, security_history_window
from marketmart.operators.frames import literal_frame
from marketmart.runtime import materialize_as_parquet

# Round portfolio returns to this many decimals so that ties do not depend on summation order.
_TIE_DECIMALS = 12


def value_at_risk(
    bars_df: DataFrame,
    actions_df: DataFrame,
    holdings_df: DataFrame,
    *,
    tail_percent: float = 1
) -> DataFrame:
    """Compute tail risk for each held security, each sector and the whole portfolio.

    A scenario is a day with at least one return. Returns are computed between consecutive bars,
    regardless of gaps, and adjusted for the corporate actions in `actions_df`. Missing returns are
    imputed with that day's mean return. The tail is the worst `tail_percent` of the scenarios,
    rounded up. The result is empty if there are no scenarios or no holdings.

    Args:
        holdings_df: One row per `security_key`, with `symbol`, `sector` and the `amount` held.
            Rows without a positive amount are ignored.

    Returns:
        One row per `level` and `name`, with its `exposure`, the minimum and mean loss in its own
        tail (`value_at_risk` and `expected_shortfall`), and its mean loss in the portfolio's tail
        (`contribution`). At each level, contributions sum to the portfolio's expected shortfall.
    """
    positions_df = holdings_df.filter("amount > 0").select(
        "security_key", "amount", _rollup_positions()
    )
    returns_df = materialize_as_parquet(
        _compute_adjusted_returns(bars_df, actions_df).join(
            positions_df, "security_key", "left"
        )
    )
    exposures_df = positions_df.select("amount", inline("positions"))
    total_exposure = positions_df.agg(F.sum(col("amount").cast("double"))).scalar()

    # There is at most one scenario per calendar day, which bounds the collect and all arrays below.
    market_return = avg("return")
    observed_weight = F.sum(col("amount") / total_exposure)
    excess_return = (
        F.sum(col("amount") / total_exposure * col("return"))
        - observed_weight * market_return
    )
    portfolio_return = F.round(
        market_return + coalesce(excess_return, lit(0.0)), _TIE_DECIMALS
    )
    scenarios_df = returns_df.groupBy("date_key").agg(
        market_return.alias("market"), portfolio_return.alias("gain")
    )
    sorted_scenarios = sorted(
        scenarios_df.collect(), key=lambda row: (row.gain, row.date_key)
    )
    tail_size = math.ceil(len(sorted_scenarios) * tail_percent / 100)
    rank_rows = [
        (row.date_key, rank, row.market) for rank, row in enumerate(sorted_scenarios)
    ]
    rank_schema = {"date_key": "int", "place": "int", "market": "double"}
    scenario_ranks_df = literal_frame(bars_df.sparkSession, rank_schema, rank_rows)

    excess_pnl_df = (
        returns_df.join(broadcast(scenario_ranks_df), "date_key")
        .select(
            inline("positions"), "place", expr("amount * (return - market) AS excess")
        )
        .groupBy("level", "name", "place")
        .agg(F.sum("excess").alias("excess"))
        .groupBy("level", "name")
        .agg(collect_list(struct("place", "excess")).alias("own"))
    )
    market_returns = from_json(
        lit(json.dumps([row.market for row in sorted_scenarios])), "array<double>"
    )
    observed_days = coalesce("own", array())
    imputed_days = transform(
        array_except(
            sequence(lit(0), lit(len(sorted_scenarios) - 1)), observed_days["place"]
        ),
        lambda rank: struct(rank.alias("place"), lit(0.0).alias("excess")),
    )

    def compute_losses(days: Column) -> Column:
        exposure = col("exposure").cast("double")
        return transform(
            days,
            lambda day: 0.0 - exposure * market_returns[day["place"]] - day["excess"],
        )

    def compute_tail_mean(tail_losses: Column) -> Column:
        return (
            aggregate(tail_losses, lit(0.0), lambda acc, loss: acc + loss) / tail_size
        )

    all_days = col("days")
    return (
        exposures_df.filter(lit(tail_size > 0))
        .groupBy("level", "name")
        .agg(F.sum(col("amount").cast("decimal(38,0)")).alias("exposure"))
        .join(excess_pnl_df, ["level", "name"], "left")
        .withColumn("days", concat(observed_days, imputed_days))
        .withColumn(
            "tail",
            F.slice(sort_array(compute_losses(all_days), asc=False), 1, tail_size),
        )
        .select(
            "level",
            "name",
            "exposure",
            array_min("tail").alias("value_at_risk"),
            compute_tail_mean(col("tail")).alias("expected_shortfall"),
            compute_tail_mean(
                compute_losses(F.filter(all_days, lambda day: day["place"] < tail_size))
            ).alias("contribution"),
        )
    )


def _rollup_positions() -> Column:
    """Return an array of a holding's (`level`, `name`) keys for security, sector and portfolio."""
    name_by_level = {
        "security": col("symbol"),
        "sector": coalesce_unknown("sector"),
        "portfolio": lit(""),
    }
    rollup_keys = (
        struct(lit(level).alias("level"), name.alias("name"))
        for level, name in name_by_level.items()
    )
    return array(*rollup_keys).alias("positions")


def _compute_adjusted_returns(bars_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    closes_df = bars_df.select("security_key", "date_key", "id", "close_price")
    adjusted_close = col("close_price") * col("factor")
    adjusted_return = (
        try_divide(adjusted_close, lag(adjusted_close).over(security_history_window()))
        - 1
    )
    returns_df = with_adjustment_factors(closes_df, bars_df, actions_df).withColumn(
        "return", adjusted_return
    )
    return returns_df.select("security_key", "date_key", "return").dropna()
