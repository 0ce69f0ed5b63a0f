"""Time series diagnostic jobs: autocorrelation, trend, seasonality, outliers and stationarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    posexplode,
    try_divide,
)

from packcast.domain import SEASON_LENGTH, SERIES_KEYS
from packcast.functions import arrays, stationarity
from packcast.functions.fill import fill_neighbor_mean, fill_zero
from packcast.operators.anomalies import detect_seasonal_anomalies
from packcast.operators.backtest import split_panel
from packcast.operators.decomposition import (
    additive_decomposition,
    multiplicative_decomposition,
)
from packcast.operators.panel import Panel, build_panel, drop_incomplete_dates
from packcast.plans import inputs
from packcast.runtime import create_local_df
from packcast.sources.runs import Run


def rolling_mean(spark: SparkSession, data_dir: str, *, width: int = 4) -> DataFrame:
    """Smooth each gap-filled series with a trailing moving average."""
    panel = inputs.load_filled_panel(spark, data_dir)
    smoothed = arrays.trailing_mean(col("y"), width)
    return panel.with_columns(smoothed=smoothed).to_long("y", "smoothed")


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend each series with three differencing variants.

    A date is dropped from a variant (``preparation``) if any series has no difference on that date.
    """
    differenced = _load_panel_with_fills(spark, data_dir).stack(
        "preparation", "delta", _difference_columns()
    )
    deltas = differenced.checkpointed().to_long("delta")
    return drop_incomplete_dates(deltas, "delta", within=["preparation"])


def lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each week's value with the next week's, for use in a lag plot."""
    panel = inputs.load_filled_panel(spark, data_dir)
    paired = panel.with_columns(
        next_ds=arrays.drop_first_n(panel.dates, 1),
        y_next=arrays.drop_first_n(col("y"), 1),
    )
    return paired.to_long("y", "next_ds", "y_next", stop=-1)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at all lags."""
    acf_by_lag = posexplode(stationarity.autocorrelations(col("y"))).alias(
        "lag_no", "acf"
    )
    acf_df = inputs.load_filled_panel(spark, data_dir).frame.select(
        *SERIES_KEYS, acf_by_lag
    )
    return acf_df.withColumn("lag_no", col("lag_no") + 1)


def decompose_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into a sum of trend, yearly seasonality and residual."""
    components = additive_decomposition(inputs.load_filled_panel(spark, data_dir))
    long_df = components.to_long("y", "trend", "seasonal", "residual", "scaled")
    return long_df.where(col("trend").isNotNull())


def decompose_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each positive series into a product of trend, yearly seasonality and residual."""
    components = multiplicative_decomposition(inputs.load_filled_panel(spark, data_dir))
    return components.to_long("y", "trend", "seasonal", "residual")


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect up to five anomalous weeks per series, adjusting for yearly seasonality."""
    return detect_seasonal_anomalies(inputs.load_filled_panel(spark, data_dir))


def network_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect up to five anomalous weeks in network-wide sales, adjusting for yearly seasonality."""
    return detect_seasonal_anomalies(
        build_panel(inputs.sales(spark, data_dir), (), min_history=1)
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) unit root test on each series."""
    panel = inputs.load_filled_panel(spark, data_dir)
    results = panel.with_columns(test=stationarity.dickey_fuller(col("y")))
    return results.frame.select(*SERIES_KEYS, "test.*")


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that remain non-stationary under each of five preprocessing variants."""
    variants = {
        "filled": col("y"),
        "detrended": col("scaled"),
        **{name: array_compact(delta) for name, delta in _difference_columns().items()},
    }
    stacked = additive_decomposition(_load_panel_with_fills(spark, data_dir)).stack(
        "preparation", "y", variants
    )
    is_nonstationary = col("test.nonstationary")
    counts = (
        stacked.with_columns(test=stationarity.dickey_fuller(col("y")))
        .frame.groupBy("preparation")
        .agg(
            count("*").alias("n_series"),
            count_if(is_nonstationary.isNull()).alias("n_untestable"),
            count_if(is_nonstationary).alias("n_nonstationary"),
        )
    )
    return (
        create_local_df(spark, zip(variants), "preparation string")
        .join(counts, "preparation", "left")
        .fillna(0)
        .withColumn("share", try_divide("n_nonstationary", "n_series"))
    )


def kpss_diff_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the KPSS differencing order per series and cutoff, and save the counts per order."""
    run = Run.start(spark, "kpss_diff_orders", output_dir)
    folds = split_panel(inputs.load_filled_panel(spark, data_dir), min_test=0)
    diff_order = stationarity.kpss_diff_order(col("train"))
    orders = run.save(
        folds.select("cutoff", *SERIES_KEYS, diff_order.alias("diffs")), "orders"
    )
    run.save(_count_series_by_order(orders, "diffs"), "series_per_order")
    return orders


def seasonal_diff_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate the yearly differencing order needed for stable seasonality, per series and cutoff.

    ``n_series`` is the number of series with the same order at that cutoff.
    """
    run = Run.start(spark, "seasonal_diff_orders", output_dir)
    folds = split_panel(inputs.load_filled_panel(spark, data_dir), min_test=0)
    results = folds.withColumn(
        "test", stationarity.seasonal_diff_order(col("train"), SEASON_LENGTH)
    )
    orders = run.save_fits(results.select("cutoff", *SERIES_KEYS, "test.*"), "orders")
    counts = run.save(
        _count_series_by_order(orders, "seasonal_diffs"), "series_per_order"
    )
    return orders.join(counts, ["cutoff", "seasonal_diffs"]).select(
        *orders.columns, "n_series"
    )


def _load_panel_with_fills(spark: SparkSession, data_dir: str) -> Panel:
    return inputs.load_observed_panel(spark, data_dir).with_columns(
        y=fill_neighbor_mean(col("y")), y_zero=fill_zero(col("y")).cast("array<double>")
    )


def _difference_columns() -> dict[str, Column]:
    return {
        "zero_diff1": arrays.difference(col("y_zero")),
        "filled_diff1": arrays.difference(col("y")),
        "filled_diff2": arrays.difference(col("y"), lag=2),
    }


def _count_series_by_order(orders: DataFrame, order: str) -> DataFrame:
    return orders.groupBy("cutoff", order).agg(count("*").alias("n_series"))
