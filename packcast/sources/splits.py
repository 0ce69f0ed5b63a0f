"""Read, write and audit train/test splits of keys, the ``sold`` label and feature columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from packcast.domain import HORIZON, SERIES_KEYS, WEEK_KEYS
from packcast.functions.scalars import is_missing
from packcast.runtime import map_concurrently
from packcast.sources import files

SPLIT_KEYS = ("fold", "split_name")
_NON_FEATURE_COLUMNS = ("sample_id", *SPLIT_KEYS, *WEEK_KEYS, "sold")


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the names of all columns except the keys and the label, in schema order."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the ``train`` or ``test`` split."""
    return df.where(col("split_name") == split_name)


def filter_last_fold(df: DataFrame) -> DataFrame:
    """Return the rows of the highest-numbered fold."""
    return df.where(col("fold") == df.agg(F.max("fold")).first()[0])


def split_by_test_dates(
    df: DataFrame, test_dates: Sequence[date], gap: int = HORIZON
) -> DataFrame:
    """Create one fold per test date, numbered from 0, training on rows ``gap`` or more weeks older."""
    ds = col("ds")
    split_labels = [
        when(ds == test_date, "test").when(
            ds <= test_date - timedelta(weeks=gap), "train"
        )
        for test_date in test_dates
    ]
    split_key_cols = posexplode(array(*split_labels).cast("array<string>")).alias(
        *SPLIT_KEYS
    )
    return df.drop(*SPLIT_KEYS).select("*", split_key_cols).dropna(subset="split_name")


def write_splits(df: DataFrame, path: str) -> None:
    """Write the splits as Parquet, partitioned as ``<path>/fold=<n>/split_name=<name>``."""
    df.write.partitionBy(*SPLIT_KEYS).parquet(path)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions written by :func:`write_splits`, validating that their schemas match."""
    partition_dirs = [
        f"{path}/{fold}/{split}"
        for fold in files.list_child_names(spark, path)
        for split in files.list_child_names(spark, f"{path}/{fold}")
    ]
    schema = (
        _resolve_common_schema(spark, partition_dirs)
        .add("fold", "integer")
        .add("split_name", "string")
    )
    return spark.read.schema(schema).parquet(path)


def read_split_files(
    spark: SparkSession, paths: Mapping[tuple[int, str], str]
) -> DataFrame:
    """Read and union Parquet datasets from explicit paths: ``{(fold, split_name): path}``."""
    schema = _resolve_common_schema(spark, list(paths.values()))
    split_dfs = [
        spark.read.schema(schema)
        .parquet(path)
        .withColumns({"fold": lit(fold), "split_name": lit(split_name)})
        for (fold, split_name), path in paths.items()
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def read_split_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a :func:`write_splits` directory, or one of files with ``train`` or ``test`` in the name.

    Files whose names are otherwise identical form a fold. Folds are numbered in name order.
    """
    names = files.list_child_names(spark, path)
    if all(name.startswith("fold=") for name in names):
        return read_splits(spark, path)
    name_parts = {name: re.split("(train|test)", name, maxsplit=1) for name in names}
    file_splits = {
        name: (parts[0] + parts[2], parts[1])
        for name, parts in name_parts.items()
        if len(parts) > 1
    }
    fold_keys = sorted({fold_key for fold_key, _ in file_splits.values()})
    paths = {
        (fold_keys.index(fold_key), split): f"{path}/{name}"
        for name, (fold_key, split) in file_splits.items()
    }
    return read_split_files(spark, paths)


def read_feature_csv(
    spark: SparkSession, train_path: str, test_path: str, schema: StructType | str
) -> DataFrame:
    """Read train and test feature matrices from CSV, tagged by ``split_name``.

    The read fails if a header or value does not match the declared schema.
    """
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )
    train_df = reader.csv(str(train_path)).withColumn("split_name", lit("train"))
    return train_df.unionByName(
        reader.csv(str(test_path)).withColumn("split_name", lit("test"))
    )


def audit_splits(df: DataFrame) -> DataFrame:
    """Report the size, date range and data quality issues of each split.

    Counts rows with a missing label, a missing feature or a duplicate key, train rows that leak
    into the test period, and test rows for outlets absent from the fold's training data.
    """
    row_count = col("n")
    is_train = col("split_name") == "train"
    missing_flags = array(
        lit(False), *(is_missing(col(f"`{name}`")) for name in get_feature_names(df))
    )
    key_stats_df = df.groupBy(*SPLIT_KEYS, *WEEK_KEYS).agg(
        count("*").alias("n"),
        count_if(col("sold").isNull()).alias("n_unlabelled"),
        count_if(array_contains(missing_flags, True)).alias("n_incomplete"),
    )
    outlet_in_train = bool_or(is_train).over(Window.partitionBy("fold", "outlet_id"))
    series_start = F.min("ds").over(Window.partitionBy(*SPLIT_KEYS, *SERIES_KEYS))
    date_stats_df = (
        key_stats_df.withColumn("was_trained", outlet_in_train)
        .withColumn("series_start", series_start)
        .groupBy(*SPLIT_KEYS, "ds")
        .agg(
            F.sum(row_count).alias("n"),
            count_if(col("ds") == col("series_start")).alias("n_series"),
            F.sum("n_unlabelled").alias("n_unlabelled"),
            F.sum("n_incomplete").alias("n_incomplete"),
            F.sum(row_count - 1).alias("n_repeated"),
            F.sum(when(col("was_trained"), 0).otherwise(row_count)).alias("n_unseen"),
        )
    )
    test_start = F.min(when(~is_train, col("ds"))).over(Window.partitionBy("fold"))
    is_leaking = is_train & (col("ds") >= col("test_start"))
    return (
        date_stats_df.withColumn("test_start", test_start)
        .groupBy(*SPLIT_KEYS)
        .agg(
            F.sum(row_count).alias("n_rows"),
            F.sum("n_series").alias("n_series"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            *(
                F.sum(name).alias(name)
                for name in ("n_unlabelled", "n_incomplete", "n_repeated")
            ),
            F.sum(when(is_leaking, row_count).otherwise(0)).alias("n_leaking"),
            F.sum("n_unseen").alias("n_unseen"),
        )
    )


def _resolve_common_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    if not paths:
        raise ValueError("There are no splits to read.")
    dfs = map_concurrently(spark, lambda path: spark.read.parquet(path), paths)
    for path, df in zip(paths, dfs):
        if mismatched_cols := set(df.dtypes) ^ set(dfs[0].dtypes):
            raise ValueError(
                f"{path} and {paths[0]} differ in the columns {sorted(mismatched_cols)}."
            )
    return StructType(list(dfs[0].schema))
