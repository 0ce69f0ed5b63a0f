"""Shipment sizing expressions. Rows must have the policy columns ``pack_size`` and ``writeoff_pct``."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, try_add, try_multiply, when


def uplift_factor() -> Column:
    """Return the tickets to ship per ticket of demand, allowing for the planned write-off."""
    return 100.0 / (100 - col("writeoff_pct"))


def packs_for_demand(demand: Column) -> Column:
    """Return the minimum number of packs (at least one) covering integer demand plus write-off.

    Uses integer division because floating-point rounding can push demand that exactly fills its
    packs over the boundary and add an extra pack. No intermediate value exceeds the required ticket
    count, so the result is null only if the demand or policy is null, or that count overflows bigint.
    """
    demand = demand.cast("long")
    sell_through_pct = 100 - col("writeoff_pct")
    base_tickets = try_multiply(_integer_divide(demand, sell_through_pct), lit(100))
    tickets = try_add(
        base_tickets,
        _integer_divide(
            demand % sell_through_pct * 100 + sell_through_pct - 1, sell_through_pct
        ),
    )
    return (
        _integer_divide(when(demand < 1, 0).otherwise(tickets - 1), col("pack_size"))
        + 1
    )


def shipment_for_demand(demand: Column) -> Column:
    """Return the total tickets in the packs needed to cover demand, or null on bigint overflow."""
    return try_multiply(packs_for_demand(demand), col("pack_size"))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
