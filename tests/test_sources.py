"""Test directory ingestion, write/read round trips and idempotent reruns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from packcast import cli
from packcast.domain import WEEK_KEYS
from packcast.operators.panel import aggregate_weekly_totals
from packcast.plans import loading, panels
from packcast.runtime import session_settings
from packcast.sources import sales_export, splits
from packcast.sources.stored_panel import get_panel_table
from packcast.sources.tables import read_table
from tests import awkward_tables
from tests.support import get_single_output_path, collect_sorted_rows, week_date


def test_sales_export_ingestion_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # Synthetic export files; the "broken" line is deliberately malformed.
    valid_lines = [f"{i},2019-10-06,1,7,2,1,5,{i}" for i in range(2, 300)]
    (input_dir / "a.csv").write_text(
        "\r\n".join([awkward_tables.CSV_HEADER, *valid_lines, "broken"])
    )

    def ingest():
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            return loading.ingest_sales_export(
                spark, "", folder=str(input_dir), output_dir=output_dir
            )

    assert ingest().where("line_id = row_id").count() == len(valid_lines)
    (input_dir / "0.csv").write_text(
        "\n".join([awkward_tables.CSV_HEADER, valid_lines[0], valid_lines[0]])
    )
    ingest()
    assert (
        spark.read.parquet(f"{output_dir}/exported_sales").count()
        == len(valid_lines) + 2
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/export_quarantine")
    ) == [(300, "a.csv", "broken", "bad_shape")]
    assert (
        sales_export.read_sales_csv(spark, str(input_dir)).count()
        == len(valid_lines) + 2
    )


def test_loading_actuals_from_directory_matches_loading_from_table(
    spark, awkward_dir, tmp_path
):
    inbox_table = pq.read_table(f"{awkward_dir}/actuals_inbox.parquet")
    (tmp_path / "in").mkdir()
    for name in inbox_table["file_name"].unique():
        file_table = inbox_table.filter(
            pa.compute.field("file_name") == name
        ).drop_columns("file_name")
        pq.write_table(file_table, tmp_path / "in" / name.as_py())
    loaded_df = loading.load_actuals_folder(
        spark, "", folder=str(tmp_path / "in"), output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        loading.load_actuals_folder(spark, awkward_dir)
    )
    actuals_df, quarantine_df = (
        spark.read.parquet(
            get_single_output_path(tmp_path, "load_actuals_folder", name)
        )
        for name in ("actuals", "quarantine")
    )
    assert collect_sorted_rows(actuals_df) == collect_sorted_rows(
        loaded_df.where("is_valid").select(actuals_df.columns)
    )
    assert (
        quarantine_df.count() == 4
        and quarantine_df.where("ds = '2020-04-31'").count() == 1
    )


def test_stored_panels_and_exported_sheets_round_trip(spark, awkward_dir, tmp_path):
    panel_df = panels.prepare_filled_panels(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    for fill_method in ("backward", "neighbor"):
        stored_df = spark.read.parquet(
            get_single_output_path(
                tmp_path, "prepare_filled_panels", f"{fill_method}_filled"
            )
        )
        expected_df = panel_df.select(*WEEK_KEYS, col(f"y_{fill_method}").alias("y"))
        assert stored_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            stored_df
        ) == collect_sorted_rows(expected_df)

    loading.export_wide_sheets(spark, awkward_dir, output_dir=str(tmp_path))
    sheets_dir = get_single_output_path(tmp_path, "export_wide_sheets", "sheets")
    cells_df = loading.import_wide_sheets(spark, "", folder=sheets_dir)
    # Series headers must use unsigned IDs, so the import ignores the column for outlet -2.
    importable_df = panel_df.where("outlet_id >= 0").select(*WEEK_KEYS, "y_backward")
    assert collect_sorted_rows(cells_df.select(*WEEK_KEYS, "y")) == collect_sorted_rows(
        importable_df
    )
    csv_files = list(tmp_path.rglob("*.csv"))
    assert sorted(file.parent.name for file in csv_files) == [
        f"district_id={n}" for n in (-1, 1, 2)
    ]
    header, *lines = csv_files[0].read_text().splitlines()
    assert header.startswith("date,") and lines == sorted(lines)


def test_fold_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    folds_df = panels.rolling_origin_folds(spark, awkward_dir, output_dir=str(tmp_path))
    partition_df = spark.read.parquet(
        get_single_output_path(
            tmp_path, "rolling_origin_folds", "folds/fold=2/split_name=test"
        )
    )
    assert collect_sorted_rows(partition_df) == collect_sorted_rows(
        folds_df.where("fold = 2 and step > 0").select(partition_df.columns)
    )


def test_splits_round_trip_and_reject_schema_mismatch(spark, awkward_dir, tmp_path):
    features_df = read_table(spark, awkward_dir, "fold_features")
    path = str(tmp_path / "splits")
    splits.write_splits(features_df, path)
    assert (
        splits.read_splits(spark, path)
        .select(features_df.columns)
        .intersectAll(features_df)
        .count()
        == 150
    )
    split_df = splits.read_split_files(
        spark, {(7, "test"): f"{path}/fold=0/split_name=test"}
    )
    assert collect_sorted_rows(split_df.groupBy("fold", "split_name").count()) == [
        (7, "test", 25)
    ]
    features_df.drop("fold", "split_name", "f_c").write.parquet(
        f"{path}/fold=9/split_name=test"
    )
    with pytest.raises(ValueError, match="f_c"):
        splits.read_splits(spark, path)


def test_weekly_panel_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            loading.upsert_weekly_panel(spark, awkward_dir, output_dir=str(tmp_path))
        )
        for _ in range(2)
    )
    stored_df = get_panel_table(spark, str(tmp_path / "weekly_panel")).read()
    assert first_run == second_run and collect_sorted_rows(stored_df) == [
        (*row[:3], row[4]) for row in first_run
    ]


def test_upserting_changed_sales_requires_new_delivery_name(spark, tmp_path):
    sales_rows = awkward_tables.generate_sales_rows()[:20]
    output_dir = str(tmp_path / "out")
    for name, rows in {
        "old": sales_rows[::2],
        "new": sales_rows[1::2],
        "all": sales_rows,
    }.items():
        (tmp_path / name).mkdir()
        awkward_tables.write_table(tmp_path / name, "ticket_sales", rows)
    loading.upsert_weekly_panel(spark, str(tmp_path / "old"), output_dir=output_dir)
    with pytest.raises(ValueError, match="new name"):
        loading.upsert_weekly_panel(spark, str(tmp_path / "all"), output_dir=output_dir)
    merged_df = loading.upsert_weekly_panel(
        spark, f"{tmp_path}/new", delivery="may", output_dir=output_dir
    )
    expected_df = aggregate_weekly_totals(
        read_table(spark, str(tmp_path / "all"), "ticket_sales")
    )
    assert collect_sorted_rows(
        merged_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_large_sheet_is_parsed_across_multiple_partitions(spark, tmp_path):
    lines = [
        "date,note,1_7,2_7",
        *(f"{week_date(week)},x,{week},{-week}\r" for week in range(300)),
        "",
        "total",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(lines))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        cells_df = loading.import_wide_sheets(spark, "", folder=str(tmp_path))
        parsed_rows = collect_sorted_rows(
            cells_df.withColumn("task", spark_partition_id())
        )
    assert len({row[-1] for row in parsed_rows}) > 1
    assert [row[:-1] for row in parsed_rows] == [
        (1, week + 2, column, game_code, 7, week_date(week), sign * week)
        for week in range(300)
        for column, game_code, sign in ((3, 1, 1), (4, 2, -1))
    ]


def test_cli_passes_options_and_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "costliest_outlets",
            awkward_dir,
            "--count",
            "2",
            "--result",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).agg(F.max("place")).first()[0] == 2
