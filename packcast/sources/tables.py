"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

NODES_TYPE = (
    "array<struct<feature: string, threshold: double, missing_left: boolean, left_pos: int,"
    " right_pos: int, leaf_value: double, cover: bigint>>"
)

SCHEMAS = {
    "ticket_sales": (
        "row_id bigint, ds date, game_code bigint, outlet_id bigint, district_id bigint,"
        " region_id bigint, draw_id bigint, sold bigint, reported_at timestamp"
    ),
    "export_lines": "line_id bigint, file_name string, raw_line string",
    "archive_sheets": "sheet_id bigint, file_name string, csv_text string",
    "weekly_actuals": "outlet_id bigint, game_code bigint, ds date, sold bigint",
    "actuals_inbox": "file_name string, ds string, game_code string, outlet_id bigint, sold double",
    "planner_forecasts": (
        "forecast_id bigint, model string, ds date, game_code bigint, outlet_id bigint,"
        " forecast double, issued_at timestamp"
    ),
    "outlet_roster": "outlet_id bigint, ds date, game_code bigint, base_forecast double",
    "game_policy": "game_code bigint, pack_size bigint, writeoff_pct bigint, price bigint",
    "model_trees": f"tree_id bigint, fold int, nodes {NODES_TYPE}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema.

    The schemas of ``fold_features`` and ``trial_log`` are inferred, since their features and
    parameters vary.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent hash of all rows as 16 hex digits."""
    hash_sum = rows.agg(F.sum(xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"
