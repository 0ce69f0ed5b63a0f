"""Parse CSV sales exports into typed rows, quarantining invalid lines with a rejection reason."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    get,
    split,
    when,
)

from packcast.functions.parsing import parse_date, parse_integer, strip, unquote
from packcast.runtime import broadcast_if_small
from packcast.sources import files
from packcast.sources.lines import read_numbered_lines

FIELDS = (
    "row_id",
    "ds",
    "game_code",
    "outlet_id",
    "district_id",
    "region_id",
    "draw_id",
    "sold",
)
REQUIRED_FIELDS = ("ds", "game_code", "outlet_id", "sold")
LINE_KEY = ("line_id", "file_name")


def read_export_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files in a directory as ``line_id`` (per file), ``file_name`` and ``raw_line``."""
    lines_df = read_numbered_lines(spark, directory)
    return lines_df.selectExpr("line_no as line_id", "file_name", "line as raw_line")


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and, if that is ``ok``, its typed fields.

    The error statuses are, in order of precedence: ``bad_shape`` (not exactly eight fields),
    ``bad_value`` (a field cannot be parsed as its type) and ``missing`` (a required field is empty).
    """
    cells = split("raw_line", ",", len(FIELDS) + 1)
    text_exprs = {
        f"{name}_text": _clean_cell(get("cells", index))
        for index, name in enumerate(FIELDS)
    }
    text_cols = {name: col(f"{name}_text") for name in FIELDS}
    typed_cols = {
        name: (parse_date if name == "ds" else parse_integer)(text_cols[name])
        for name in FIELDS
    }
    malformed_flags = array(
        *((text_cols[name] != "") & col(name).isNull() for name in FIELDS)
    )
    status = (
        when(~array_size("cells").eqNullSafe(len(FIELDS)), "bad_shape")
        .when(array_contains(malformed_flags, True), "bad_value")
        .when(
            array_contains(array(*(text_cols[name] for name in REQUIRED_FIELDS)), ""),
            "missing",
        )
        .otherwise("ok")
    )
    return (
        lines_df.withColumn("cells", cells)
        .withColumns(text_exprs)
        .where(~text_cols["ds"].eqNullSafe("ds"))
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            *LINE_KEY,
            "raw_line",
            "status",
            *(when(col("status") == "ok", col(name)).alias(name) for name in FIELDS),
        )
    )


def parse_valid_sales(lines_df: DataFrame) -> DataFrame:
    """Parse export lines and return the valid rows with typed columns."""
    return parse_export_lines(lines_df).where(col("status") == "ok").select(*FIELDS)


def read_sales_csv(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of CSV exports and return the valid rows with typed columns."""
    return parse_valid_sales(read_export_lines(spark, directory))


def store_export_lines(
    parsed_df: DataFrame, sales_path: str, quarantine_path: str
) -> None:
    """Idempotently append valid lines to the sales table and invalid lines to the quarantine table.

    Lines already in a table are skipped, so a rerun completes an interrupted write.
    """
    is_valid = col("status") == "ok"
    _append_new_lines(parsed_df.where(is_valid).select(*LINE_KEY, *FIELDS), sales_path)
    _append_new_lines(
        parsed_df.where(~is_valid).select(*LINE_KEY, "raw_line", "status"),
        quarantine_path,
    )


def _clean_cell(cell: Column) -> Column:
    return unquote(strip(cell, " \t\r"))


def _append_new_lines(lines_df: DataFrame, path: str) -> None:
    spark = lines_df.sparkSession
    if files.exists(spark, path):
        incoming_files_df = broadcast_if_small(lines_df.select("file_name").distinct())
        existing_df = (
            spark.read.schema(lines_df.schema)
            .parquet(path)
            .join(incoming_files_df, "file_name", "semi")
        )
        lines_df = lines_df.join(existing_df, list(LINE_KEY), "anti")
    lines_df.write.mode("append").parquet(path)
