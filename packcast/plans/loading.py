"""Jobs that ingest delivered files into typed tables and export tables as CSV sheets."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from packcast.domain import WEEK_KEYS
from packcast.functions.fill import fill_backward
from packcast.operators import history
from packcast.operators.panel import build_panel
from packcast.plans import inputs
from packcast.runtime import checkpointed
from packcast.sources import actuals, sales_export, splits, wide_sheets
from packcast.sources.runs import Run
from packcast.sources.stored_panel import merge_sales, get_panel_table
from packcast.sources.tables import read_table

SECOND_LOAD_START = datetime(2019, 1, 1, tzinfo=timezone.utc)
UNKNOWN_DISTRICT_ID = -1


def ingest_sales_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate CSV sales exports, write the valid rows as typed records and quarantine the rest.

    Reads the files in ``folder`` if given, otherwise the ``export_lines`` table. Returns the status
    of every line. Idempotent: rerunning on the same ``output_dir`` writes no duplicate lines.
    """
    run = Run.start(spark, "ingest_sales_export", output_dir)
    if folder:
        lines = sales_export.read_export_lines(spark, folder)
    else:
        lines = read_table(spark, data_dir, "export_lines")
    parsed = checkpointed(sales_export.parse_export_lines(lines))
    sales_export.store_export_lines(
        parsed, run.shared_path("exported_sales"), run.shared_path("export_quarantine")
    )
    return parsed.drop("raw_line")


def load_actuals_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Cast a delivery of actuals to the scoring schema and quarantine rows that cannot be cast.

    Reads the data files in ``folder`` if given, otherwise the ``actuals_inbox`` table.
    """
    run = Run.start(spark, "load_actuals_folder", output_dir)
    if folder:
        raw_actuals = actuals.read_delivery(spark, folder)
    else:
        raw_actuals = read_table(spark, data_dir, "actuals_inbox")
    normalized = actuals.normalize_actuals(raw_actuals)
    run.save_all(
        actuals=normalized.where("is_valid").select(*actuals.FIELDS),
        quarantine=normalized.where(~col("is_valid")).select("file_name", "raw.*"),
    )
    return normalized.drop("raw")


def load_fold_splits(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each train and test split as a separate dataset, then read them back and audit them."""
    path = Run.start(spark, "load_fold_splits", output_dir).path("splits")
    df = inputs.splits(spark, data_dir)
    splits.write_splits(df, path)
    return splits.audit_splits(df if df.isEmpty() else splits.read_splits(spark, path))


def import_wide_sheets(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Unpivot date-by-series sheets with differing columns into one long table of cells.

    Reads the files under ``folder`` if given, otherwise the table of archived sheets.
    """
    return inputs.read_sheet_cells(spark, data_dir, folder)


def consolidate_sales_history(
    spark: SparkSession,
    data_dir: str,
    *,
    export_folder: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all sources into one weekly history per series and write it with each value's source.

    The order of precedence is actuals, reported sales, archived sheets. Exports count as reported
    sales and are read from ``export_folder`` if given, otherwise from the table of export lines.
    """
    run = Run.start(spark, "consolidate_sales_history", output_dir)
    inbox_actuals = actuals.normalize_actuals(
        read_table(spark, data_dir, "actuals_inbox")
    )
    exported_sales = inputs.exported_sales(spark, data_dir, export_folder)
    actuals_dfs = read_table(spark, data_dir, "weekly_actuals"), inbox_actuals.where(
        "is_valid"
    )
    sources = {
        "actuals": history.aggregate_weekly_sales(*actuals_dfs),
        "sales": history.aggregate_weekly_sales(
            inputs.sales(spark, data_dir), exported_sales
        ),
        "archive": history.deduplicate_cells(inputs.read_sheet_cells(spark, data_dir)),
    }
    return run.save(history.merge_by_precedence(sources), "history")


def export_wide_sheets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the backward-filled panel as one wide CSV sheet per district, and return the lines.

    An outlet that changed districts is listed under the highest ``district_id`` it reported.
    """
    run = Run.start(spark, "export_wide_sheets", output_dir)
    panel = build_panel(
        inputs.sales(spark, data_dir), highest=["district_id"]
    ).with_columns(
        y=fill_backward(col("y")),
        district_id=coalesce("district_id", lit(UNKNOWN_DISTRICT_ID)),
    )
    lines = checkpointed(wide_sheets.format_sheet_lines(panel, "y", "district_id"))
    wide_sheets.write_sheets(lines, run.path("sheets"), "district_id")
    return lines


def upsert_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str = "sales",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the earlier reports into the panel, upsert the later ones and return a row-level diff.

    Each load is idempotent, so an interrupted job can be rerun on the same ``output_dir``.
    New sales need a unique ``delivery`` name; reusing a name with different rows is an error.
    """
    run = Run.start(spark, "upsert_weekly_panel", output_dir)
    table = get_panel_table(spark, run.shared_path("weekly_panel"))
    sales = inputs.sales(spark, data_dir)
    is_second_load = col("reported_at") >= SECOND_LOAD_START
    first_load = merge_sales(table, sales.where(~is_second_load), f"{delivery}-first")
    second_load = merge_sales(table, sales.where(is_second_load), f"{delivery}-second")

    snapshot = table.read(after=first_load).withColumnRenamed("y", "y_before")
    action = (
        when(col("y").isNull(), "kept")
        .when(col("y_before").isNull(), "inserted")
        .otherwise("updated")
    )
    return snapshot.join(table.changes(second_load), list(WEEK_KEYS), "full").select(
        *WEEK_KEYS,
        "y_before",
        coalesce("y", "y_before").alias("y"),
        action.alias("action"),
    )
