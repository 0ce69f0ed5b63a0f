"""Tests that approximate profiling statistics stay within their error bounds."""

import pytest

from packcast.operators.profile import approx_distinct_by_month
from packcast.plans import profiling
from tests.support import collect_sorted_rows, run_duckdb_sql


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    sales_pdf = run_duckdb_sql(
        "SELECT district_id, game_code, sold FROM ticket_sales", data_dir
    ).to_pandas()
    groups = sales_pdf.dropna().groupby(["district_id", "game_code"]).sold
    result = profiling.approx_sales_quartiles(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        sold = groups.get_group(row[:2])
        assert (row.n, row.minimum, row.maximum) == (len(sold), sold.min(), sold.max())
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert estimate in set(sold)
            assert (sold < estimate).sum() <= (quantile + 0.01) * row.n + 1
            assert (sold <= estimate).sum() >= (quantile - 0.01) * row.n - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_sql(
        """
        SELECT game_code, coalesce(month, 'all'), count(*), count(DISTINCT outlet_id),
               count(DISTINCT draw_id)
        FROM (SELECT *, strftime(ds, '%Y-%m') AS month FROM ticket_sales)
        WHERE game_code IS NOT NULL AND ds IS NOT NULL GROUP BY game_code, ROLLUP (month)
        """,
        data_dir,
    )
    expected = {row[:2]: row[2:] for row in zip(*exact_counts.to_pydict().values())}
    result = profiling.approx_active_outlets(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: n[0] for key, n in expected.items()
    }
    for row in result:
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05)


def test_merged_sketches_are_accurate_at_high_cardinality(spark):
    facts_df = spark.range(400_000).selectExpr(
        "1 as game",
        "make_date(2019, 1 + id div 100000, 1) as ds",
        "id % 250000 as outlet",
    )
    counts_df = approx_distinct_by_month(facts_df, "game", {"n": "outlet"})
    estimates = [row.n for row in counts_df.orderBy("period_name").collect()]
    assert estimates == pytest.approx([100_000] * 4 + [250_000], rel=0.03)


def test_distinct_estimate_is_invariant_to_duplicates_and_row_order(spark):
    facts_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "1 as game", "date'2019-01-06' as ds", "id"
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            approx_distinct_by_month(df, "game", {"n": "id"}).drop("n_rows")
        )
        for df in (facts_df, facts_df.union(facts_df).repartition(5))
    )
    assert baseline == with_duplicates
