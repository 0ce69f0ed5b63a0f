"""Tests that per-series fitting jobs limit the byte size of Arrow batches sent to Python."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col

from packcast.functions.batched import MAX_BATCH_BYTES
from packcast.plans import backtests, diagnostics
from packcast.sources import runs
from tests.support import get_physical_plan

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
JOBS = [
    backtests.compare_smoothing_variants,
    diagnostics.seasonal_diff_orders,
    backtests.backtest_sarima,
    backtests.backtest_stored_panel,
]


def test_arrow_batches_of_long_series_respect_byte_limit(spark, tmp_path):
    def get_batch_bytes(series: pa.Array) -> pa.Array:
        return pa.array([series.nbytes] * len(series))

    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    series = array_repeat(col("id").cast("double"), 500)
    sizes_df = spark.range(0, 4000, 1, 1).select(
        arrow_udf(get_batch_bytes, "long")(series).alias("n")
    )
    saved_df = runs.Run.start(spark, "job", str(tmp_path)).save_fits(sizes_df, "sizes")
    assert saved_df.agg(F.max("n")).first()[0] < 1.05 * int(
        original_limit or MAX_BATCH_BYTES
    )
    assert (
        saved_df.count() == 4000
        and spark.conf.get(MAX_BATCH_BYTES_KEY, None) == original_limit
    )


@pytest.mark.parametrize("job", JOBS)
def test_fitting_jobs_apply_batch_byte_limit(spark, awkward_dir, monkeypatch, job):
    def record_limit_and_save(df, path, save_table=runs.save_table):
        if "ArrowEvalPython" in get_physical_plan(df):
            limits.append(spark.conf.get(MAX_BATCH_BYTES_KEY, None))
        return save_table(df, path)

    limits = []
    monkeypatch.setattr(runs, "save_table", record_limit_and_save)
    job(spark, awkward_dir)
    assert limits == [spark.conf.get(MAX_BATCH_BYTES_KEY, str(MAX_BATCH_BYTES))]
