"""Test that streaming output matches batch results across stops, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from packcast.plans import streams_sql
from packcast.sources.tables import SCHEMAS
from packcast.streaming.feeds import ParquetStreamSource
from packcast.streaming.sales import maintain_game_totals
from tests import awkward_tables
from tests.support import assert_same_table, run_duckdb_sql


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    sales_rows = awkward_tables.generate_sales_rows()
    input_dir = tmp_path / "ticket_sales.parquet"
    input_dir.mkdir()
    source = ParquetStreamSource(
        spark, str(input_dir), SCHEMAS["ticket_sales"], interval="200 milliseconds"
    )

    def write_batch_and_await_commit(batch_id):
        awkward_tables.write_table(
            tmp_path, "ticket_sales", sales_rows[batch_id::2], "_hidden"
        )
        (input_dir / "_hidden").rename(input_dir / f"{batch_id}.parquet")
        deadline = time.monotonic() + 120
        while not (tmp_path / f"totals/_checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            maintain_game_totals, source, str(tmp_path / "totals")
        )
        try:
            write_batch_and_await_commit(0)
            write_batch_and_await_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    expected = run_duckdb_sql(streams_sql.STREAM_GAME_WEEK_TOTALS, str(tmp_path))
    assert_same_table(stream_future.result().read().toArrow(), expected)
