"""Salted joins and group aggregates for skewed keys.

The rows of each key are distributed over up to 64 salts. The other side of the join is replicated
only to the salts that key uses, so a key with a single row costs no more than in a plain join.
Adaptive query execution can split each salt further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, explode, expr, lit, pmod, xxhash64

# The salts used by a key are tracked in a single bigint bitmask.
NUM_SALTS = 64


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup_df`` of any size that has few rows per key.

    ``salt_by`` is a column that varies within a key, or ``*``. ``how`` is inner, left, semi or
    anti. ``rows`` is read twice.
    """
    salted_df = _add_salt(rows, salt_by)
    replicated_df = _explode_salts(
        salted_df.groupBy(*keys).agg(_used_salts_bitmask()).join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    Rows with a null key and groups whose totals fail ``having`` are dropped. ``rows`` is read twice.
    """
    salted_df = _add_salt(rows, salt_by)
    agg_exprs = (total.alias(name) for name, total in totals.items())
    totals_df = salted_df.groupBy(key).agg(_used_salts_bitmask(), *agg_exprs)
    if having is not None:
        totals_df = totals_df.where(having)
    return salted_df.join(_explode_salts(totals_df), [key, "_salt"]).drop("_salt")


def _add_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("int"))


def _used_salts_bitmask() -> Column:
    return bit_or(expr("shiftleft(1L, _salt)")).alias("_used")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    salts = expr(f"filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(_used, bit) = 1)")
    return groups_df.withColumn("_salt", explode(salts)).drop("_used")
