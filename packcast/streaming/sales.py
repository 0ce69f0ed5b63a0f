"""Tables maintained incrementally from the stream of sales reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from packcast.domain import WEEK_KEYS
from packcast.functions.scalars import utc_date
from packcast.operators.panel import filter_valid_facts
from packcast.runtime import broadcast_if_small
from packcast.sources.keyed_table import KeyedTable
from packcast.streaming.feeds import ParquetStreamSource

# A report is late if it was sent more than this many days after its week closed.
GRACE_DAYS = 7


def maintain_weekly_panel(sales: ParquetStreamSource, path: str) -> KeyedTable:
    """Maintain total sales ``y`` per series and week, deduplicating reports by ``row_id``.

    The query is stateless. Duplicates within a batch are combined before the shuffle, and seen IDs
    are stored in a table partitioned by week, so a batch reads only the weeks it affects. Reports
    are shuffled once by ID for the anti join, and the new ones once more by series and week.
    """
    table = KeyedTable(
        sales.spark,
        path,
        WEEK_KEYS,
        "game_code bigint, outlet_id bigint, ds date, y bigint, n_reports bigint,"
        " last_reported_at timestamp",
        partition="ds",
    )
    seen_ids = KeyedTable(
        sales.spark, f"{path}_ids", ("ds", "row_id"), "ds date, row_id bigint", "ds"
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        dates_df = broadcast_if_small(batch_df.select("ds").distinct())
        batch_df = batch_df.dropDuplicates(list(seen_ids.keys))
        new_reports_df = batch_df.join(
            seen_ids.read_matching(dates_df), list(seen_ids.keys), "anti"
        )
        increments_df = new_reports_df.groupBy(*WEEK_KEYS).agg(
            F.sum("sold").alias("sold"),
            count("*").alias("n_added"),
            F.max("reported_at").alias("reported_at"),
        )
        updates_df = increments_df.join(
            table.read_matching(dates_df), list(WEEK_KEYS), "left"
        ).selectExpr(
            *WEEK_KEYS,
            "coalesce(y, 0) + sold as y",
            "coalesce(n_reports, 0) + n_added as n_reports",
            "greatest(last_reported_at, reported_at) as last_reported_at",
        )
        new_reports_df.persist()
        try:
            # Write IDs last so a batch that fails between the upserts replays against the same IDs.
            table.upsert(updates_df, load_id)
            seen_ids.upsert(new_reports_df, load_id)
        finally:
            new_reports_df.unpersist()

    reports_df = filter_valid_facts(sales.rows()).select(
        "row_id", *WEEK_KEYS, "sold", "reported_at"
    )
    sales.run(reports_df, seen_ids, upsert_batch, also_writes=[table])
    return table


def maintain_game_totals(sales: ParquetStreamSource, path: str) -> KeyedTable:
    """Maintain weekly sales totals per game, split into on-time and late reports."""
    table = KeyedTable(
        sales.spark,
        path,
        ("game_code", "ds"),
        "game_code bigint, ds date, sold bigint, on_time_sold bigint, late_sold bigint,"
        " n_rows bigint, n_late bigint",
    )
    is_late = datediff(utc_date(col("reported_at")), "ds") > GRACE_DAYS

    def sum_sold_if(condition: Column) -> Column:
        return F.sum(when(condition, col("sold")).otherwise(0))

    totals_df = (
        filter_valid_facts(sales.rows(), ["game_code"])
        .groupBy(*table.keys)
        .agg(
            F.sum("sold").alias("sold"),
            sum_sold_if(~is_late).alias("on_time_sold"),
            sum_sold_if(is_late).alias("late_sold"),
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
        )
    )
    sales.run(totals_df, table, table.upsert)
    return table
