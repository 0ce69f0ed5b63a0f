"""Manage job output paths and the append-only metrics table shared by all runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from packcast.functions.batched import limit_series_batch_size
from packcast.runtime import map_concurrently, get_shared_dir

log = logging.getLogger(__name__)


def generate_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def save_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a new Parquet table and read it back, which also truncates the lineage."""
    frame.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    saved_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return (
        saved_df.select(*(f"`{name}`" for name in frame.columns))
        if partition_by
        else saved_df
    )


def string_map_literal(values: Mapping[str, object]) -> Column:
    """Convert a mapping to a ``map<string,string>`` literal."""
    key_value_cols = [lit(str(part)) for item in values.items() for part in item]
    return create_map(*key_value_cols).cast("map<string,string>")


def read_run_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all metrics logged under ``output_dir``: run, step, params, metric, value and run_id."""
    return spark.read.parquet(f"{output_dir}/run_metrics")


@dataclass(frozen=True)
class Run:
    """A single execution of a job.

    Run-specific outputs go to a new directory, ``<output_dir>/<job>/<run_id>``, so nothing is
    overwritten. Tables shared across runs, such as ``run_metrics``, are directly in ``output_dir``.
    """

    spark: SparkSession
    job: str
    output_dir: str
    run_id: str

    @classmethod
    def start(cls, spark: SparkSession, job: str, output_dir: str | None = None) -> Run:
        """Start a run. ``output_dir`` defaults to a new path in the cluster's shared directory."""
        run_id = generate_id()
        output_dir = str(
            output_dir or f"{get_shared_dir(spark)}/packcast/{run_id}"
        ).rstrip("/")
        log.info("%s: run %s writes to %s", job, run_id, output_dir)
        return cls(spark, job, output_dir, run_id)

    def path(self, name: str) -> str:
        """Return the path of a run-specific output."""
        return f"{self.output_dir}/{self.job}/{self.run_id}/{name}"

    def shared_path(self, name: str) -> str:
        """Return the path of a table shared across runs."""
        return f"{self.output_dir}/{name}"

    def save(self, frame: DataFrame, name: str, **write_kwargs) -> DataFrame:
        """Write a run output with :func:`save_table` and read it back."""
        return save_table(frame, self.path(name), **write_kwargs)

    def save_fits(self, frame: DataFrame, name: str) -> DataFrame:
        """Call :meth:`save` with a small batch size, for plans that send whole series to Python."""
        with limit_series_batch_size(self.spark):
            return self.save(frame, name)

    def save_all(self, **frames: DataFrame) -> None:
        """Write multiple run outputs concurrently, using each keyword as the output name."""
        map_concurrently(
            self.spark, lambda name: frames[name].write.parquet(self.path(name)), frames
        )

    def log_metrics(self, results_df: DataFrame, metrics: Sequence[str]) -> None:
        """Unpivot the ``metrics`` columns of ``results_df`` and append them to the metrics table.

        Each value is labelled with the ``run``, ``step`` and ``params`` columns. If absent, these
        default to the job name, 0 and an empty map.
        """
        defaults = {
            "run": lit(self.job),
            "step": lit(0),
            "params": string_map_literal({}),
        }
        missing_cols = {
            name: value
            for name, value in defaults.items()
            if name not in results_df.columns
        }
        wide_df = results_df.withColumns(missing_cols).select(
            "run",
            col("step").cast("int"),
            "params",
            *(col(metric).cast("double") for metric in metrics),
        )
        long_df = wide_df.unpivot(list(defaults), list(metrics), "metric", "value")
        long_df.write.mode("append").parquet(
            self.shared_path(f"run_metrics/run_id={self.run_id}")
        )
