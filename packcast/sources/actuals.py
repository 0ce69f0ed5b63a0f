"""Read and normalize loosely typed deliveries of actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    regexp_extract,
    struct,
    when,
)

from packcast.functions.parsing import parse_code, parse_date, strip
from packcast.functions.scalars import truncate_to_long

DELIVERY_SCHEMA = "ds string, game_code string, outlet_id bigint, sold double"
FIELDS = ("ds", "game_code", "outlet_id", "sold")

# Delivery directories also contain unrelated files. Data file names contain this substring.
DATA_FILE_MARKER = "parquet"
MAX_QUANTITY = 1e18


def read_delivery(
    spark: SparkSession, directory: str, schema: str = DELIVERY_SCHEMA
) -> DataFrame:
    """Read all data files in a directory, adding the source ``file_name`` to each row."""
    reader = spark.read.schema(schema).option("pathGlobFilter", f"*{DATA_FILE_MARKER}*")
    return reader.parquet(str(directory)).select("_metadata.file_name", *FIELDS)


def normalize_actuals(raw_df: DataFrame) -> DataFrame:
    """Cast rows from data files to the scoring schema, handling each column independently.

    A value that cannot be cast becomes null and sets ``is_valid`` to false. The ``raw`` struct
    preserves the original values.
    """
    date_text = regexp_extract(strip(col("ds").cast("string"), " "), r"\A([^ T]*)", 1)
    typed_cols = {
        "ds": parse_date(date_text),
        "game_code": parse_code(strip(col("game_code").cast("string"), " ")),
        "outlet_id": col("outlet_id"),
        "sold": when(F.abs("sold") < MAX_QUANTITY, truncate_to_long(col("sold"))),
    }
    is_valid = ~array_contains(array(*(col(name).isNull() for name in FIELDS)), True)
    return (
        raw_df.where(col("file_name").contains(DATA_FILE_MARKER))
        .select(
            "file_name",
            *(column.alias(name) for name, column in typed_cols.items()),
            struct(*FIELDS).alias("raw"),
        )
        .withColumn("is_valid", is_valid)
    )
