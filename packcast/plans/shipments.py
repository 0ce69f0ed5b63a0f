"""Jobs that convert forecasts into shipments and compute the shortage and surplus costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from packcast.domain import SERIES_KEYS, WEEK_KEYS
from packcast.operators import allocation, scoring
from packcast.operators.allocation import FORECAST_KEYS
from packcast.operators.backtest import select_best_baseline, forecast_recent_mean
from packcast.operators.panel import filter_valid_facts
from packcast.operators.ranking import flag_best_candidate, top_n_per_group
from packcast.plans import inputs
from packcast.runtime import checkpointed
from packcast.sources.runs import Run
from packcast.sources.scorecards import write_scorecards
from packcast.sources.tables import read_table

SCORECARD_KEYS = ("model", "ds", "game_code")


def recent_mean_stocking_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one week's shortage and surplus costs per game for a four-week mean forecast.

    This is the simplest pipeline from raw sales to losses, and the baseline every model must beat.
    """
    forecasts = forecast_recent_mean(
        filter_valid_facts(inputs.sales(spark, data_dir)), SERIES_KEYS
    )
    shipments = allocation.get_valid_shipments(
        forecasts, inputs.read_policy(spark, data_dir)
    )
    return scoring.add_losses(scoring.scorecard(shipments, ["cutoff"])).select(
        *("cutoff", "game_code", "ops_count", "sales", "origin_predict", "predict"),
        *("lost_sales", "over_sales", "over_plan_sales", "losses"),
    )


def plan_shipments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Round the planners' forecasts up to whole packs; write the plan and the rejected rows."""
    run = Run.start(spark, "plan_shipments", output_dir)
    allocated = allocation.allocate_shipments(
        inputs.forecasts(spark, data_dir), inputs.read_policy(spark, data_dir)
    )
    base_cols = (*FORECAST_KEYS, "forecast_id", "status")
    plan = checkpointed(
        allocated.select(*base_cols, "predicted", "uplift", "shipment", "packs")
    )
    is_ok = col("status") == "ok"
    run.save_all(
        shipment_plan=plan.where(is_ok).drop("status"),
        not_shipped=plan.where(~is_ok).select(*base_cols),
    )
    return plan


def best_baseline_shipments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Plan next week's shipment for each series using its best-scoring mean baseline."""
    run = Run.start(spark, "best_baseline_shipments", output_dir)
    best_forecasts = select_best_baseline(
        inputs.load_zero_filled_panel(spark, data_dir)
    )
    plan = allocation.get_valid_shipments(
        best_forecasts, inputs.read_policy(spark, data_dir)
    )
    plan = plan.select(*SERIES_KEYS, "model", "score", "predicted", "shipment")
    return run.save(plan, "shipment_plan")


def ideal_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shipments for a perfect forecast, and the surplus caused by the policy alone."""
    actuals_with_policy = allocation.join_policy(
        inputs.actuals(spark, data_dir), inputs.read_policy(spark, data_dir)
    )
    surplus = col("ideal") - col("actual")
    return allocation.add_ideal_shipment(actuals_with_policy).select(
        *WEEK_KEYS, "actual", "ideal", surplus.alias("planned_surplus")
    )


def actuals_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actuals for each planner's games and dates, flagging those with a forecast."""
    forecast_keys = read_table(spark, data_dir, "planner_forecasts").select(
        *FORECAST_KEYS
    )
    forecast_flags = forecast_keys.distinct().withColumn("has_forecast", lit(True))
    in_scope = allocation.join_model_scope(
        inputs.actuals(spark, data_dir), forecast_keys
    )
    return in_scope.join(forecast_flags, list(FORECAST_KEYS), "left").fillna(
        False, "has_forecast"
    )


def forecast_scorecard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each planner's forecasts and shipments on 18 metrics per game and date.

    Overwrites the CSV scorecard of each planner in the input; other scorecards are left unchanged.
    """
    run = Run.start(spark, "forecast_scorecard", output_dir)
    metrics = scoring.scorecard(
        _load_shipments_with_actuals(spark, data_dir), ["model", "ds"]
    )
    scorecard = checkpointed(metrics.drop("price"))
    write_scorecards(scorecard, run.shared_path("scorecards"), "model")
    return scorecard


def business_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planner's shortage and surplus costs per game and date."""
    scorecard = scoring.scorecard(
        _load_shipments_with_actuals(spark, data_dir), ["model", "ds"]
    )
    return scoring.add_losses(scorecard).select(
        *(*SCORECARD_KEYS, "price", "lost_sales", "over_sales", "over_plan_sales"),
        *("lost_sales_losses", "losses", "over_plan_losses"),
    )


def loss_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sum and log each planner's losses over all games and dates, and flag the lowest total."""
    run = Run.start(spark, "loss_totals", output_dir)
    scorecard = scoring.add_losses(
        scoring.scorecard(_load_shipments_with_actuals(spark, data_dir), ["model"])
    )
    totals = checkpointed(
        scoring.total_losses(scorecard, ["model"]).drop("surplus_cost")
    )
    run.log_metrics(
        totals.withColumnRenamed("model", "run"), totals.drop("model").columns
    )
    return flag_best_candidate(totals, "model", F.min("losses"))


def costliest_outlets(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each planner's top ``count`` outlets by losses, excluding games without a price."""
    priced_shipments = _load_shipments_with_actuals(spark, data_dir).where(
        col("price").isNotNull()
    )
    scorecard = scoring.add_losses(
        scoring.scorecard(priced_shipments, ["model", "outlet_id"])
    )
    totals = scoring.total_losses(scorecard, ["model", "outlet_id"])
    return top_n_per_group(
        totals, count, [desc("losses"), "outlet_id"], ["model"]
    ).select("model", "place", "outlet_id", "lost_sales", "over_sales", "losses")


def roster_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship nothing to outlets not on the roster, and one pack to listed ones without a forecast."""
    return _load_roster_shipments(spark, data_dir).select(
        *FORECAST_KEYS, "status", "predicted", "shipment"
    )


def roster_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortage and surplus costs per game and date for roster-based shipments.

    Actuals count only for rows with a forecast, so a roster-only outlet has zero sales.
    """
    shipments = allocation.join_actuals(
        _load_roster_shipments(spark, data_dir), inputs.actuals(spark, data_dir)
    )
    shipments = shipments.withColumn(
        "actual", when(col("has_forecast"), col("actual")).otherwise(0)
    )
    return scoring.add_losses(scoring.scorecard(shipments, ["model", "ds"])).select(
        *SCORECARD_KEYS,
        "ops_count",
        "sales",
        "predict",
        "lost_sales",
        "over_sales",
        "losses",
    )


def _load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.get_valid_shipments(
        inputs.forecasts(spark, data_dir), inputs.read_policy(spark, data_dir)
    )


def _load_shipments_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation.join_actuals(
        _load_shipments(spark, data_dir), inputs.actuals(spark, data_dir)
    )


def _load_roster_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    roster = read_table(spark, data_dir, "outlet_roster")
    policy = inputs.read_policy(spark, data_dir)
    return allocation.apply_roster(_load_shipments(spark, data_dir), roster, policy)
