"""Read text files with line numbers that do not depend on how the input is partitioned."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from packcast.runtime import broadcast_if_small, checkpointed


def read_numbered_lines(
    spark: SparkSession, directory: str, recursive: bool = False
) -> DataFrame:
    """Read a directory's text files as ``file_path``, ``file_name``, ``line_no`` and ``line``.

    ``line_no`` is 1-based within each file, so it is stable when more files arrive. Large files
    are read in multiple blocks, and only the per-block line counts are shuffled to number them.
    """
    lines_df = checkpointed(
        spark.read.text(
            str(directory), lineSep="\n", recursiveFileLookup=recursive
        ).select(
            "_metadata.file_path",
            "_metadata.file_name",
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_path", "block", (cumulative_lines - col("last_serial")).alias("shift")
        )
    )
    return lines_df.join(broadcast_if_small(offsets_df), ["file_path", "block"]).select(
        "file_path",
        "file_name",
        (col("serial") + col("shift")).alias("line_no"),
        "line",
    )
