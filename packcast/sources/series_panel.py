"""Save and load a panel as one row per series, with the calendar in a separate metadata table.

A long-format table (one row per series and week) must be scanned for its dates and shuffled by
series before model fitting. This format avoids both, and reads only the array columns a fit uses.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from packcast.operators.panel import Panel
from packcast.runtime import create_local_df
from packcast.sources import files
from packcast.sources.runs import save_table

_METADATA_SCHEMA = "calendar array<date>, keys array<string>, columns string"


def save_panel(panel: Panel, path: str) -> Panel:
    """Write a panel to a new directory and read it back. The calendar acts as the commit marker."""
    series_df = save_table(panel.frame, f"{path}/series")
    metadata_rows = [(panel.calendar, panel.keys, series_df.schema.toDDL())]
    writer = create_local_df(
        series_df.sparkSession, metadata_rows, _METADATA_SCHEMA
    ).write
    writer.options(**files.SUCCESS_MARKER_OPTIONS).parquet(f"{path}/calendar")
    return replace(panel, frame=series_df)


def is_series_panel(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains complete or partial :func:`save_panel` output."""
    return files.exists(spark, f"{path}/series")


def load_panel(spark: SparkSession, path: str) -> Panel:
    """Load a panel written by :func:`save_panel`. The series data is read lazily."""
    if not files.is_write_complete(spark, f"{path}/calendar"):
        raise ValueError(f"{path} holds no whole panel in series form.")
    metadata = spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/calendar").first()
    series_df = spark.read.schema(metadata.columns).parquet(f"{path}/series")
    return Panel(series_df, tuple(metadata.calendar), tuple(metadata.keys))
