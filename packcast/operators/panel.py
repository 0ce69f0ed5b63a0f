"""Build and transform panels: sales series aligned on a shared calendar."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    inline,
    isnan,
    lit,
    map_from_entries,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from packcast.domain import MIN_HISTORY, SERIES_KEYS
from packcast.functions import arrays
from packcast.functions.scalars import week_ending
from packcast.runtime import (
    broadcast_if_small,
    checkpointed,
    create_local_df,
    compute_task_count,
)

# Target fact rows per panel partition. Series are small but expensive to model, so the partition
# count is set explicitly instead of letting adaptive execution coalesce by size.
FACTS_PER_TASK = 2_000_000

# Number of dates pre-aggregated into a single row while building a panel.
_DATES_PER_CHUNK = 8


@dataclass(frozen=True)
class Panel:
    """One row per series; every array column has one element per calendar date, null if missing.

    Row size is bounded by the calendar length regardless of the fact count, and the calendar by
    the number of distinct dates. Once the panel is built, all per-series work is a projection.
    """

    frame: DataFrame
    calendar: tuple[date, ...]
    keys: tuple[str, ...] = SERIES_KEYS

    @property
    def dates(self) -> Column:
        """The calendar as an array literal."""
        return _array_literal(self.calendar, "date")

    def count_through(self, day: date) -> int:
        """Count the calendar dates on or before ``day``."""
        return bisect_right(self.calendar, day)

    def with_columns(self, **columns: Column) -> Panel:
        """Add or replace columns."""
        return replace(self, frame=self.frame.withColumns(columns))

    def checkpointed(self) -> Panel:
        """Checkpoint the panel so it can be reused without recomputation."""
        return replace(self, frame=checkpointed(self.frame))

    def evaluated(self, *names: str) -> Panel:
        """Add an optimiser barrier so the named columns are evaluated only once.

        The optimiser would otherwise inline their expressions into downstream filters and Python
        UDFs. Passing them through a single-row generator prevents that.
        """
        other_cols = self.frame.drop(*names).columns
        return replace(
            self, frame=self.frame.select(*other_cols, inline(array(struct(*names))))
        )

    def where(self, condition: Column) -> Panel:
        """Keep the series that meet a condition."""
        return replace(self, frame=self.frame.where(condition))

    def stack(
        self, label_col: str, value: str, variants: Mapping[str, Column]
    ) -> Panel:
        """Unpivot to one row per series and variant: name in key ``label_col``, array in ``value``."""
        structs = [
            struct(lit(name).alias(label_col), column.alias(value))
            for name, column in variants.items()
        ]
        stacked_df = self.frame.select(*self.keys, inline(array(*structs)))
        return Panel(stacked_df, self.calendar, (label_col, *self.keys))

    def with_min_history(
        self, min_history: int = MIN_HISTORY, value: str = "y"
    ) -> Panel:
        """Keep the series observed on at least ``min_history`` dates."""
        return self.evaluated(value).where(size(array_compact(value)) >= min_history)

    def days_earlier(self, values: Column, days: int) -> Column:
        """Lag ``values`` by ``days`` days; null where the lagged date is not in the calendar."""
        index_by_ordinal = {day.toordinal(): i for i, day in enumerate(self.calendar)}
        lag_indices = [
            index_by_ordinal.get(day.toordinal() - days, -1) for day in self.calendar
        ]
        return arrays.take(values, _array_literal(lag_indices, "int"))

    def to_long(
        self,
        *value_cols: str,
        carry: Sequence[str] = (),
        start: int = 0,
        stop: int | None = None,
    ) -> DataFrame:
        """Explode to one row per series and date, with keys, ``ds``, ``carry`` and ``value_cols``.

        ``start`` and ``stop`` select calendar positions like a Python slice.
        """
        indices = range(len(self.calendar))[start:stop]
        zipped = F.slice(arrays_zip("ds", *value_cols), indices.start + 1, len(indices))
        long_df = self.frame.withColumn("ds", self.dates).select(
            *self.keys, *carry, inline(zipped)
        )
        return long_df.select(*self.keys, "ds", *carry, *value_cols)

    def to_windows(
        self,
        window_cols: Sequence[str],
        width: int,
        start: int,
        value_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`to_long`, with a trailing window of ``width`` values for each of ``window_cols``.

        ``start`` must leave room for the first window.
        """
        zipped = F.slice(arrays_zip("ds", *value_cols), start + 1, len(self.calendar))
        long_df = self.frame.withColumn("ds", self.dates).select(
            *self.keys, *window_cols, posexplode(zipped).alias("_at", "_week")
        )
        window_start = col("_at") + (start - width + 2)
        windows = (
            F.slice(name, window_start, width).alias(name) for name in window_cols
        )
        return long_df.select(*self.keys, "_week.*", *windows)


def filter_valid_facts(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "sold"
) -> DataFrame:
    """Drop facts with a null key, a null date, or a null or NaN value."""
    for name in (*keys, "ds", value):
        facts = facts.where(col(name).isNotNull())
    if dict(facts.dtypes)[value] in ("float", "double"):
        facts = facts.where(~isnan(value))
    return facts


def aggregate_weekly_totals(
    facts: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "sold"
) -> DataFrame:
    """Sum facts to one ``y`` per series and date. Hot keys are pre-aggregated before the shuffle."""
    return (
        filter_valid_facts(facts, keys, value)
        .groupBy(*keys, "ds")
        .agg(F.sum(value).alias("y"))
    )


def build_panel(
    facts: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    value: str = "sold",
    *,
    min_history: int = MIN_HISTORY,
    every_week: bool = False,
    highest: Sequence[str] = (),
) -> Panel:
    """Sum facts per series and date and align the series, as array ``y``, on a shared calendar.

    The calendar holds the dates seen in any series, including series below ``min_history``. With
    ``every_week``, dates are mapped to their week-ending Sunday and the calendar has no gaps.
    Each column in ``highest`` is aggregated to its maximum per series.
    """
    facts = filter_valid_facts(facts, keys, value)
    if every_week:
        facts = facts.withColumn("ds", week_ending(col("ds")))
    facts_per_date = dict(facts.groupBy("ds").count().collect())
    calendar = sorted(facts_per_date)
    if every_week and calendar:
        n_weeks = (calendar[-1] - calendar[0]).days // 7 + 1
        calendar = [calendar[0] + timedelta(weeks=week) for week in range(n_weeks)]

    n_tasks = compute_task_count(
        facts.sparkSession, sum(facts_per_date.values()), FACTS_PER_TASK
    )
    panel = align_series(facts, calendar, keys, value, n_tasks=n_tasks, highest=highest)
    return panel.with_min_history(min_history) if min_history > 1 else panel


def align_series(
    facts: DataFrame,
    calendar: Sequence[date],
    keys: Sequence[str],
    value: str,
    *,
    n_tasks: int | None = None,
    highest: Sequence[str] = (),
) -> Panel:
    """Sum facts into one array per series, with an element for each date of a given calendar.

    Facts are first summed into chunks of a few dates. This pre-aggregates hot keys before the
    shuffle and leaves far fewer rows to collect than one per date would.
    """
    date_slots = [(day, *divmod(i, _DATES_PER_CHUNK)) for i, day in enumerate(calendar)]
    slots_df = broadcast(
        create_local_df(facts.sparkSession, date_slots, "ds date, _run int, _slot int")
    )
    sums_sql = ", ".join(
        f"sum(if(_slot = {slot}, `{value}`, null))" for slot in range(_DATES_PER_CHUNK)
    )
    max_aggs = [F.max(name).alias(name) for name in highest]
    chunks_df = (
        facts.join(slots_df, "ds")
        .groupBy(*keys, "_run")
        .agg(expr(f"array({sums_sql})").alias("_sums"), *max_aggs)
    )
    if keys and n_tasks:
        chunks_df = chunks_df.repartition(n_tasks, *keys)
    chunk_map = map_from_entries(collect_list(struct("_run", "_sums")))
    series_df = chunks_df.groupBy(*keys).agg(chunk_map.alias("_runs"), *max_aggs)
    chunk_ids = sequence(lit(0), lit(len(calendar) // _DATES_PER_CHUNK))
    null_chunk = array_repeat(lit(None), _DATES_PER_CHUNK)
    ordered_chunks = arrays.let(
        col("_runs"),
        lambda chunks: transform(chunk_ids, lambda i: coalesce(chunks[i], null_chunk)),
    )
    aligned = arrays.first_n(flatten(ordered_chunks), len(calendar))
    return Panel(
        series_df.select(*keys, *highest, aligned.alias("y")),
        tuple(calendar),
        tuple(keys),
    )


def roll_up(panel: Panel, keys: Sequence[str]) -> Panel:
    """Sum ``y`` across series grouped by ``keys``; empty ``keys`` gives the grand total."""
    return align_series(panel.to_long("y"), panel.calendar, keys, "y")


def sum_panels(left: Panel, right: Panel) -> Panel:
    """Full outer join two panels over the union of their calendars, summing ``y`` on overlaps."""
    calendar = tuple(sorted({*left.calendar, *right.calendar}))

    def reindex(panel: Panel, name: str) -> Column:
        index_by_date = {day: i for i, day in enumerate(panel.calendar)}
        indices = _array_literal(
            (index_by_date.get(day, -1) for day in calendar), "int"
        )
        return arrays.take(col(name), indices)

    right_df = right.frame.select(*left.keys, col("y").alias("_other"))
    joined_df = left.frame.select(*left.keys, "y").join(
        right_df, list(left.keys), "full"
    )
    reindexed = reindex(left, "y"), reindex(right, "_other")
    summed = zip_with(*reindexed, lambda a, b: coalesce(a + b, a, b))
    return Panel(joined_df.select(*left.keys, summed.alias("y")), calendar, left.keys)


def sample_series(panel: Panel, count: int, seed: int) -> Panel:
    """Sample ``count`` whole series by a hash of the seed and their keys, numbered in ``pick_no``.

    The sample does not depend on the order or partitioning of the input.
    """
    sample_hash = md5(concat_ws("_", lit(seed), *panel.keys))
    sampled_df = (
        panel.frame.withColumn("lot", sample_hash)
        .orderBy("lot", *panel.keys)
        .limit(count)
    )
    other_cols = [name for name in panel.frame.columns if name not in panel.keys]
    sorted_rows = sort_array(collect_list(struct("lot", *panel.keys, *other_cols)))
    numbered_df = sampled_df.agg(sorted_rows.alias("picks")).select(posexplode("picks"))
    return replace(
        panel, frame=numbered_df.select("col.*", (col("pos") + 1).alias("pick_no"))
    )


def to_wide(
    weekly_df: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "y"
) -> DataFrame:
    """Pivot to one row per date and one column per series, named by its underscore-joined keys.

    Intended for a few series, such as the games; Spark fails above ``spark.sql.pivotMaxValues``.
    For larger numbers of series, export wide sheets instead.
    """
    labelled_df = checkpointed(
        weekly_df.select("ds", concat_ws("_", *keys).alias("label"), value)
    )
    return labelled_df.groupBy("ds").pivot("label").sum(value)


def exclude_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Drop rows whose ``ds`` is in ``dates``."""
    return df.where(~col("ds").isin(list(dates)))


def drop_incomplete_dates(
    df: DataFrame, value: str = "y", within: Sequence[str] = ()
) -> DataFrame:
    """Drop a date for all series of a ``within`` group if any of them has a null value on it."""
    incomplete_df = df.where(col(value).isNull()).select(*within, "ds").distinct()
    return df.join(broadcast_if_small(incomplete_df), [*within, "ds"], "anti").select(
        df.columns
    )


def _array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal in a single JVM call instead of one per element."""
    items = ", ".join(f"'{value}'" for value in values)
    return expr(f"cast(array({items}) as array<{element_type}>)")
