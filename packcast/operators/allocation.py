"""Convert forecasts to shipments and join them with the policy, actual sales and the roster.

Large inputs are aggregated to one row per join key before joining, so duplicate keys cause neither
row fan-out nor data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, max_by, when

from packcast.domain import WEEK_KEYS
from packcast.functions.scalars import is_finite, is_missing, truncate_to_long
from packcast.functions.shipping import shipment_for_demand, uplift_factor
from packcast.operators.skew import salted_join
from packcast.runtime import broadcast_if_small, checkpointed

FORECAST_KEYS = ("model", *WEEK_KEYS)


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest forecast revision per model, series and week, even if it is invalid."""
    return forecasts_df.groupBy(*FORECAST_KEYS).agg(
        F.max("forecast_id").alias("forecast_id"),
        max_by("forecast", "forecast_id").alias("forecast"),
    )


def aggregate_actuals(actuals_df: DataFrame) -> DataFrame:
    """Sum sales into one ``actual`` per series and week, treating null quantities as 0."""
    return actuals_df.groupBy(*WEEK_KEYS).agg(
        coalesce(F.sum("sold"), lit(0)).alias("actual")
    )


def join_actuals(
    df: DataFrame, totals_df: DataFrame, use_salting: bool = False
) -> DataFrame:
    """Left-join ``actual`` from :func:`aggregate_actuals`, filling unreported weeks with 0.

    Set ``use_salting`` to spread skewed join keys (many rows per series and week) across tasks.
    """
    if use_salting:
        return salted_join(df, totals_df, WEEK_KEYS, "*", "left").fillna(0, "actual")
    return df.join(totals_df, list(WEEK_KEYS), "left").fillna(0, "actual")


def join_policy(df: DataFrame, policy_df: DataFrame) -> DataFrame:
    """Add each game's pack size, write-off share and price, which are null for an unknown game.

    No broadcast hint is used: Spark auto-broadcasts the policy while its stored size allows it.
    """
    return df.join(policy_df, "game_code", "left")


def allocate_shipments(forecasts_df: DataFrame, policy_df: DataFrame) -> DataFrame:
    """Derive ``predicted`` (whole tickets), ``uplift``, ``packs`` and ``shipment`` from forecasts.

    These columns are null unless ``status`` is ``ok``. The other statuses are ``no_policy`` for an
    unknown game, ``no_forecast`` for a missing or non-finite ``forecast``, and ``out_of_range`` if
    the predicted or shipped ticket count overflows a bigint.
    """
    predicted = truncate_to_long(col("forecast"))
    shipment = col("shipment")
    status = (
        when(col("pack_size").isNull(), "no_policy")
        .when(~is_finite(col("forecast")), "no_forecast")
        .when(shipment.isNull(), "out_of_range")
        .otherwise("ok")
    )
    return (
        join_policy(forecasts_df, policy_df)
        .withColumn("shipment", shipment_for_demand(predicted))
        .withColumns(
            {
                "status": status,
                "predicted": when(shipment.isNotNull(), predicted),
                "uplift": when(shipment.isNotNull(), uplift_factor()),
                "packs": expr("shipment div pack_size"),
            }
        )
    )


def get_valid_shipments(forecasts_df: DataFrame, policy_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`allocate_shipments` with a non-null ``shipment``."""
    return allocate_shipments(forecasts_df, policy_df).where(
        col("shipment").isNotNull()
    )


def add_ideal_shipment(df: DataFrame) -> DataFrame:
    """Add ``ideal``: the shipment calculated by applying the policy to actual sales."""
    return df.withColumn("ideal", shipment_for_demand(col("actual")))


def join_model_scope(df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Replicate each row for every ``model`` that forecasts its game and, in any game, its date."""
    scope_df = broadcast_if_small(
        forecasts_df.select("model", "game_code", "ds").distinct()
    )
    games_df = scope_df.select("model", "game_code").distinct()
    return df.join(games_df, "game_code").join(
        scope_df.drop("game_code"), ["model", "ds"], "left_semi"
    )


def apply_roster(
    shipments_df: DataFrame, roster_df: DataFrame, policy_df: DataFrame
) -> DataFrame:
    """Reconcile :func:`get_valid_shipments` rows with the roster entries in each model's scope.

    An entry is active if it has a ``base_forecast``. ``status`` is set to:

    * ``planned``: has a forecast and is active; shipped as planned.
    * ``off_roster``: has a forecast but is not active; nothing is predicted or shipped.
    * ``no_forecast``: active without a forecast; one pack is predicted and shipped.
    * ``blank``: on the roster but inactive and without a forecast; one pack is shipped.
    """
    plan_df = checkpointed(shipments_df.select(*FORECAST_KEYS, "predicted", "shipment"))
    entries_df = roster_df.groupBy(*WEEK_KEYS).agg(
        bool_or(~is_missing(col("base_forecast"))).alias("active")
    )
    joined_df = plan_df.join(
        join_model_scope(entries_df, plan_df), list(FORECAST_KEYS), "full"
    )
    has_forecast = col("shipment").isNotNull()
    is_active = col("active")
    pack_size = col("pack_size")

    def choose_by_status(planned, off_roster, no_forecast, blank) -> Column:
        return (
            when(has_forecast & is_active, planned)
            .when(has_forecast, off_roster)
            .when(is_active, no_forecast)
            .otherwise(blank)
        )

    return join_policy(joined_df, policy_df).withColumns(
        {
            "has_forecast": has_forecast,
            "status": choose_by_status("planned", "off_roster", "no_forecast", "blank"),
            "predicted": choose_by_status(col("predicted"), 0, pack_size, 0),
            "shipment": choose_by_status(col("shipment"), 0, pack_size, pack_size),
        }
    )
