"""Persisted smoothing models, updated incrementally without refitting or rereading past sales.

Each row holds the series keys, the originally ``fitted`` model, the ``model`` after all updates up
to ``last_ds``, and ``n_observed``, the number of observations in those updates. Every update writes
a full snapshot to a new directory, which readers ignore until the write is complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_repeat, coalesce, col, lit, size

from packcast.domain import SERIES_KEYS, WEEK_KEYS
from packcast.models.smoothing import update_smoothing
from packcast.operators.panel import build_panel
from packcast.runtime import stored
from packcast.sources import files
from packcast.sources.runs import generate_id, save_table


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model snapshots under a path. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame | None:
        """Return the latest complete version, or None if there is none."""
        for name in reversed(files.list_child_names(self.spark, self.path)):
            if files.is_write_complete(self.spark, f"{self.path}/{name}"):
                return self.spark.read.parquet(f"{self.path}/{name}")
        return None

    def start(self, fitted_models: DataFrame) -> DataFrame:
        """Write a fresh version from a table of series keys, ``last_ds`` and a fitted ``model``."""
        initial_columns = "model as fitted", "model", "last_ds", "0L as n_observed"
        return self._store(fitted_models.selectExpr(*SERIES_KEYS, *initial_columns))

    def advance(self, sales: DataFrame) -> DataFrame:
        """Update the models by one step per sales date after ``last_ds`` and return them.

        Every model steps through the new dates of all series, using its own prediction where a
        value is missing. Sales for series without a model are ignored. This is a no-op if there are
        no new dates.
        """
        models = self.read()
        is_new = col("ds") > models.agg(F.max("last_ds")).first()[0]
        panel = build_panel(
            stored(sales.where(is_new).select(*WEEK_KEYS, "sold")), min_history=1
        )
        if not panel.calendar:
            return models
        y = coalesce("y", array_repeat(lit(None), len(panel.calendar)))
        updated_columns = {
            "model": update_smoothing(col("model"), y),
            "last_ds": lit(panel.calendar[-1]),
            "n_observed": col("n_observed") + size(array_compact(y)),
        }
        joined = models.join(panel.frame, list(SERIES_KEYS), "left")
        return self._store(joined.withColumns(updated_columns).drop("y"))

    def _store(self, models: DataFrame) -> DataFrame:
        existing_versions = files.list_child_names(self.spark, self.path)
        version = (
            int(existing_versions[-1].partition("-")[0]) + 1 if existing_versions else 0
        )
        version_path = f"{self.path}/{version:06d}-{generate_id()}"
        return save_table(models, version_path, options=files.SUCCESS_MARKER_OPTIONS)
