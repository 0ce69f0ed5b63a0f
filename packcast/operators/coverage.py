"""Series completeness metrics and evaluation of gap-filling methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    try_divide,
    unix_date,
    when,
)

from packcast.domain import MIN_HISTORY, SERIES_KEYS
from packcast.functions import errors
from packcast.functions.fill import neighborhood_bounds
from packcast.operators.panel import Panel, filter_valid_facts
from packcast.operators.ranking import add_row_number


def compute_series_lengths(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the distinct date count and the first and last observed date of each series.

    Dates are packed into bitmaps of 64 days per row, which shuffles far fewer rows than one per date.
    """
    epoch_day = unix_date("ds")
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(epoch_day, lit(64)))
    return (
        filter_valid_facts(facts, keys)
        .groupBy(*keys, shiftright(epoch_day, 6))
        .agg(
            bit_or(day_bit).alias("days"),
            F.min("ds").alias("first"),
            F.max("ds").alias("last"),
        )
        .groupBy(*keys)
        .agg(
            F.sum(bit_count("days")).alias("n_observed"),
            F.min("first").alias("first_ds"),
            F.max("last").alias("last_ds"),
        )
    )


def rank_by_coverage(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEYS, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Count observed and missing calendar dates per series, ranked shortest first in ``place``."""
    n_dates = filter_valid_facts(facts, keys).select("ds").distinct().count()
    coverage_df = compute_series_lengths(facts, keys).select(
        *keys,
        "n_observed",
        (n_dates - col("n_observed")).alias("n_missing"),
        "first_ds",
        "last_ds",
        (col("n_observed") >= min_history).alias("long_enough"),
    )
    return add_row_number(coverage_df, "place", ["n_observed", *keys])


def length_histogram(lengths_df: DataFrame, bins: int = 10) -> DataFrame:
    """Count series in equal-width bins of ``n_observed``; the last bin includes its upper edge.

    If all series have the same length, the bins span half a week on either side of it.
    """
    low = col("low")
    high = col("high")
    bin_no = col("bin_no")
    margin = when(F.min("n_observed") == F.max("n_observed"), 0.5).otherwise(0.0)
    # The number of distinct lengths is bounded by the calendar size, so they fit in one row.
    distribution_df = (
        lengths_df.groupBy("n_observed")
        .count()
        .agg(
            collect_list(struct("n_observed", "count")).alias("lengths"),
            (F.min("n_observed") - margin).alias("low"),
            (F.max("n_observed") + margin).alias("high"),
        )
        .where(low.isNotNull())
    )

    def add_if_in_bin(acc: Column, entry: Column) -> Column:
        entry_bin = floor((entry["n_observed"] - low) * bins / (high - low))
        in_bin = least(entry_bin, lit(bins - 1)) == bin_no
        return when(in_bin, acc + entry["count"]).otherwise(acc)

    return distribution_df.withColumn("bin_no", explode(lit(list(range(bins))))).select(
        "bin_no",
        (low + bin_no * (high - low) / bins).alias("lower_edge"),
        (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
        aggregate("lengths", lit(0).cast("long"), add_if_in_bin).alias("n_series"),
    )


def leave_one_out_fill_errors(panel: Panel, by: Sequence[str]) -> DataFrame:
    """Hold out each observed value in turn and compute the MAE and RMSE of every fill method."""
    y, position = col("y"), col("position")
    series_window = Window.partitionBy(*panel.keys).orderBy("position")
    before, after = neighborhood_bounds()
    neighbor_window = series_window.rangeBetween(-before, after)
    prev_y = lag(y).over(series_window)
    next_y = lead(y).over(series_window)
    prev_pos = lag(position).over(series_window)
    next_pos = lead(position).over(series_window)
    estimates = {
        "zero": lit(0.0),
        "forward": coalesce(prev_y, lit(0.0)),
        "backward": next_y,
        "linear": prev_y
        + (next_y - prev_y) * (position - prev_pos) / (next_pos - prev_pos),
        "neighbor": try_divide(
            F.sum(y).over(neighbor_window) - y, count(y).over(neighbor_window) - 1
        ),
    }
    metrics = [
        struct(
            lit(method).alias("method"),
            count(method).alias("n"),
            errors.mae(y, col(method)).alias("mae"),
            errors.rmse(y, col(method)).alias("rmse"),
        )
        for method in estimates
    ]
    exploded_y = posexplode(y.cast("array<double>")).alias("position", "y")
    return (
        panel.frame.select(*panel.keys, exploded_y)
        .where(y.isNotNull())
        .withColumns(estimates)
        .groupBy(*by)
        .agg(array(*metrics).alias("measures"))
        .select(*by, inline("measures"))
    )
