"""Read and write wide CSV sheets with one line per date and a ``<game>_<outlet>`` column per series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from packcast.functions import arrays
from packcast.functions.parsing import parse_date, parse_number, strip
from packcast.operators.panel import Panel
from packcast.operators.ranking import add_row_number
from packcast.operators.skew import salted_join
from packcast.sources.lines import read_numbered_lines

_LABEL_PATTERN = r"\A([0-9]{1,18})_([0-9]{1,18})\z"
_PADDING_CHARS = " \r"

# Series whose last key differs only in this many low bits are serialized in the same block.
_BLOCK_BITS = 12


def read_sheets(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files under a directory into one row per cell, as in :func:`parse_sheets`.

    Large files are read and parsed by multiple tasks. ``sheet_id`` numbers the files from 1 in
    path order.
    """
    lines_df = read_numbered_lines(spark, directory, recursive=True)
    first_lines_df = lines_df.where("line_no = 1").select("file_path", "line")
    headers_df = add_row_number(first_lines_df, "sheet_id", ["file_path"])
    return _split_into_cells(lines_df.drop("file_name"), headers_df, "file_path")


def parse_sheets(sheets_df: DataFrame) -> DataFrame:
    """Unpivot ``csv_text`` into one row per cell that has a valid series label and date.

    Each sheet is parsed using its own header. ``line_no`` and ``column_no`` are 1-based, and ``y``
    is null if the cell is missing or is not a plain number.
    """
    lines_df = sheets_df.select(
        "sheet_id", posexplode(split("csv_text", "\n")).alias("at", "line")
    )
    headers_df = sheets_df.select(
        "sheet_id", substring_index("csv_text", "\n", 1).alias("line")
    )
    return _split_into_cells(
        lines_df.withColumn("line_no", col("at") + 1), headers_df, "sheet_id"
    )


def format_sheet_lines(panel: Panel, value_col: str, sheet_col: str) -> DataFrame:
    """Format a panel as ``line_no`` and ``csv_line`` rows, with one sheet per ``sheet_col`` value.

    Line 0 is the header. Series are transposed in bounded blocks and the fragments of each line
    are then concatenated, so no task holds more than one block or line of a large sheet.
    """
    *outer_keys, last_key = panel.keys
    cell_texts = transform(
        value_col, lambda cell: coalesce(cell.cast("string"), lit(""))
    )
    column_cells = concat(array(concat_ws("_", *panel.keys)), cell_texts)
    block_key = struct(*outer_keys, shiftright(last_key, _BLOCK_BITS))
    blocks_df = panel.frame.groupBy(sheet_col, block_key.alias("block")).agg(
        sort_array(collect_list(struct(last_key, column_cells.alias("cells")))).alias(
            "columns"
        )
    )

    def transpose_block(columns: Column) -> Column:
        return transform(
            sequence(lit(0), lit(len(panel.calendar))),
            lambda line_no: array_join(
                transform(columns, lambda cells: cells[line_no]), ","
            ),
        )

    fragments = arrays.let(col("columns.cells"), transpose_block)
    date_cells = concat(array(lit("date")), panel.dates.cast("array<string>"))
    sorted_fragments = sort_array(collect_list(struct("block", "piece")))["piece"]
    return (
        blocks_df.select(
            sheet_col, "block", posexplode(fragments).alias("line_no", "piece")
        )
        .groupBy(sheet_col, "line_no")
        .agg(
            concat_ws(",", get(date_cells, "line_no"), sorted_fragments).alias(
                "csv_line"
            )
        )
    )


def write_sheets(lines_df: DataFrame, path: str, sheet_col: str) -> None:
    """Write each :func:`format_sheet_lines` sheet as one file in ``<path>/<sheet_col>=<value>``."""
    sorted_df = lines_df.repartition(sheet_col).sortWithinPartitions(
        sheet_col, "line_no"
    )
    sorted_df.select(sheet_col, "csv_line").write.partitionBy(sheet_col).csv(
        path, sep="\t"
    )


def _split_into_cells(
    lines_df: DataFrame, headers_df: DataFrame, sheet_col: str
) -> DataFrame:
    """Explode lines into cells, repartitioning first to distribute each sheet across tasks."""
    ds = parse_date(strip(substring_index("line", ",", 1), _PADDING_CHARS))
    data_lines_df = lines_df.withColumn("ds", ds).where(
        "line_no > 1 and ds is not null"
    )
    labels_df = headers_df.withColumn(
        "label", transform(split("line", ","), _parse_label)
    )
    repartitioned_df = data_lines_df.repartition(sheet_col, "line_no")
    labelled_df = salted_join(
        repartitioned_df, labels_df.drop("line"), [sheet_col], "line_no", "left"
    )
    cells = posexplode(arrays_zip("label", "text")).alias("column_at", "cell")
    return (
        labelled_df.withColumn("text", split("line", ","))
        .select("sheet_id", "line_no", "ds", cells)
        .where((col("column_at") > 0) & col("cell.label").isNotNull())
        .select(
            "sheet_id",
            col("line_no").cast("int"),
            (col("column_at") + 1).alias("column_no"),
            "cell.label.*",
            "ds",
            parse_number(strip(col("cell.text"), _PADDING_CHARS)).alias("y"),
        )
    )


def _parse_label(header: Column) -> Column:
    label = strip(header, _PADDING_CHARS)
    game_code, outlet_id = (
        regexp_extract(label, _LABEL_PATTERN, group).cast("long") for group in (1, 2)
    )
    return when(
        label.rlike(_LABEL_PATTERN),
        struct(game_code.alias("game_code"), outlet_id.alias("outlet_id")),
    )
