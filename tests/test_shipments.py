"""Test shipment sizing, scorecard file copies and shipment job outputs."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from packcast.functions.shipping import shipment_for_demand
from packcast.operators.allocation import (
    add_ideal_shipment,
    allocate_shipments,
    get_valid_shipments,
)
from packcast.plans import shipments
from packcast.runtime import create_local_df
from packcast.sources import files
from packcast.sources.runs import read_run_metrics
from packcast.sources.tables import SCHEMAS
from tests.support import get_single_output_path, collect_sorted_rows

_case_strategy = st.tuples(
    st.integers(-9, 10**15), st.integers(1, 50), st.integers(0, 99)
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(_case_strategy, min_size=50, max_size=100))
def test_shipment_uses_fewest_packs_covering_demand(spark, cases):
    cases = cases + [(21, 10, 30), (0, 2, 60), (0, 1, 99), (1, 1, 99), (-5, 1, 0)]
    demand_df = create_local_df(
        spark, cases, "demand bigint, pack_size bigint, writeoff_pct bigint"
    )
    shipments_df = demand_df.select("*", shipment_for_demand(col("demand")))
    for demand, pack_size, writeoff_pct, shipment in shipments_df.collect():
        assert shipment == pack_size * max(
            math.ceil(Fraction(100 * demand, 100 - writeoff_pct) / pack_size), 1
        )


def _create_policy_df(spark):
    return create_local_df(
        spark,
        [(1, 10, 30, 100), (2, 3, 50, 50), (3, 10, 30, None)],
        SCHEMAS["game_policy"],
    )


def test_allocation_flags_bigint_overflow_as_out_of_range(spark):
    forecast_rows = [
        (1, forecast)
        for forecast in (-1e19, -9e18, 1e17, 6.4e18, 6.5e18, 2.0**63, 1e300)
    ]
    forecasts_df = create_local_df(
        spark, forecast_rows, "game_code bigint, forecast double"
    )
    allocated_df = allocate_shipments(forecasts_df, _create_policy_df(spark)).select(
        "forecast", "status", "shipment"
    )
    assert [row[1:] for row in collect_sorted_rows(allocated_df)] == [
        ("out_of_range", None),
        ("ok", 10),
        ("ok", 142_857_142_857_142_860),
        ("ok", 9_142_857_142_857_142_860),
        *[("out_of_range", None)] * 3,
    ]


def test_shipment_plan_contains_only_shippable_rows(spark, awkward_dir, tmp_path):
    result_df = shipments.plan_shipments(spark, awkward_dir, output_dir=str(tmp_path))
    plan_df, not_shipped_df = (
        spark.read.parquet(get_single_output_path(tmp_path, "plan_shipments", name))
        for name in ("shipment_plan", "not_shipped")
    )
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        result_df.where("status = 'ok'").select(plan_df.columns)
    )
    assert collect_sorted_rows(not_shipped_df) == collect_sorted_rows(
        result_df.where("status != 'ok'").select(not_shipped_df.columns)
    )


def test_failed_copy_preserves_existing_scorecard(spark, tmp_path):
    spark.range(100_000, numPartitions=1).write.csv(str(tmp_path / "staged"))
    (source,), target = tmp_path.glob("staged/part*"), tmp_path / "cards/scorecard.csv"
    files.copy_file(spark, str(source), str(target))
    original_bytes = target.read_bytes()
    # Deliberately corrupt the staged file so the read fails near the end of the file.
    source.write_bytes(original_bytes[:-9] + b"corrupted")
    with pytest.raises(Exception, match="Checksum"):
        files.copy_file(spark, str(source), str(target))
    assert target.read_bytes() == original_bytes
    assert files.list_child_names(spark, str(target.parent)) == [target.name]


def test_run_metrics_are_append_only(spark, awkward_dir, tmp_path):
    totals_df = shipments.loss_totals(spark, awkward_dir, output_dir=str(tmp_path))
    first_run_df = read_run_metrics(spark, str(tmp_path)).drop("params")
    losses_df = first_run_df.where("metric = 'losses'").select("run", "value")
    assert collect_sorted_rows(losses_df) == collect_sorted_rows(
        totals_df.select("model", "losses")
    )
    shipments.loss_totals(spark, awkward_dir, output_dir=str(tmp_path))
    all_metrics = collect_sorted_rows(
        read_run_metrics(spark, str(tmp_path)).drop("params")
    )
    assert len(all_metrics) == 2 * first_run_df.count() and set(
        collect_sorted_rows(first_run_df)
    ) < set(all_metrics)
