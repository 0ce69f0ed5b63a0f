"""DuckDB reference queries for the exact (non-approximate) profiling jobs."""

from itertools import product

from packcast.plans.inputs_sql import build_query
from packcast.plans.profiling import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

_GAME_WEEKS_CTE = """
weeks AS (
    SELECT game_code, ds, sum(sold)::BIGINT AS sold FROM ticket_sales
    WHERE game_code IS NOT NULL AND ds IS NOT NULL AND sold IS NOT NULL GROUP BY ALL
)"""

PREVIEW_SALES = """
(SELECT 'first' AS edge, * FROM ticket_sales WHERE ds IS NOT NULL ORDER BY ds, row_id LIMIT 5)
UNION ALL
(SELECT 'last', * FROM ticket_sales WHERE ds IS NOT NULL ORDER BY ds DESC, row_id DESC LIMIT 5)"""

PROFILE_SALES = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name, count({name}) AS n, count(*) - n AS n_null,
       count(DISTINCT {name}) AS n_distinct, avg({name}) AS mean, stddev_samp({name}) AS std,
       min({name}) AS minimum, quantile_cont({name}, 0.25) AS q25,
       quantile_cont({name}, 0.5) AS q50, quantile_cont({name}, 0.75) AS q75,
       max({name}) AS maximum, n_distinct <= 1 AS is_constant
FROM ticket_sales""" for name in NUMERIC_COLUMNS)

CATEGORY_FREQUENCIES = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name, {name} AS code, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, {name}) AS place
FROM ticket_sales WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in CATEGORICAL_COLUMNS
)

DISTRICT_GAME_CROSSTAB = build_query(
    """
cells AS (
    SELECT district_id, game_code, sum(sold) AS sold FROM ticket_sales
    WHERE district_id IS NOT NULL AND game_code IS NOT NULL AND sold IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT * FROM (SELECT DISTINCT district_id FROM cells), (SELECT DISTINCT game_code FROM cells)
)""",
    """
SELECT district_id, game_code, coalesce(sold, 0)::DOUBLE AS sold
FROM grid LEFT JOIN cells USING (district_id, game_code)""",
)

CORRELATION_MATRIX = "\nUNION ALL".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM ticket_sales WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(NUMERIC_COLUMNS, repeat=2)
)

HIERARCHY_WEEKLY_TOTALS = build_query(
    """
members AS (
    SELECT unnest(['network', 'district', 'game', 'outlet']) AS level_name,
           unnest([0, district_id, game_code, outlet_id]) AS member_id, ds, sold
    FROM ticket_sales WHERE ds IS NOT NULL AND sold IS NOT NULL
)""",
    """
SELECT level_name, member_id, ds, sum(sold)::BIGINT AS sold, count(*) AS n_rows
FROM members WHERE member_id IS NOT NULL GROUP BY level_name, member_id, ds""",
)

GAME_TOTALS_AND_PEAKS = build_query(
    _GAME_WEEKS_CTE,
    """
SELECT game_code, sum(sold)::BIGINT AS total_sold, count(*) AS n_weeks,
       first(ds ORDER BY sold DESC, ds) AS peak_ds, max(sold) AS peak_sold
FROM weeks GROUP BY game_code""",
)

GAME_SERIES_WITHOUT_PEAKS = build_query(
    _GAME_WEEKS_CTE,
    """
grid AS (SELECT * FROM (SELECT DISTINCT game_code FROM weeks), (SELECT DISTINCT ds FROM weeks))""",
    """
SELECT game_code, ds, sold FROM grid LEFT JOIN weeks USING (game_code, ds)
WHERE ds NOT IN (DATE '2017-12-31', DATE '2018-12-30')""",
)

SEASONAL_BOX_STATS = build_query(
    _GAME_WEEKS_CTE,
    """
periods AS (
    SELECT game_code, unnest(['year', 'month']) AS period_kind,
           unnest([year(ds), month(ds)])::INT AS period_no, sold
    FROM weeks
),
boxes AS (
    SELECT game_code, period_kind, period_no, count(*) AS n, quantile_cont(sold, 0.25) AS q25,
           quantile_cont(sold, 0.5) AS q50, quantile_cont(sold, 0.75) AS q75
    FROM periods GROUP BY ALL
)""",
    """
SELECT game_code, period_kind, period_no, n, q25, q50, q75,
       least(min(sold) FILTER (sold >= q25 - 1.5 * (q75 - q25)), q25) AS whisker_low,
       greatest(max(sold) FILTER (sold <= q75 + 1.5 * (q75 - q25)), q75) AS whisker_high,
       count(*) FILTER (greatest(q25 - sold, sold - q75) > 1.5 * (q75 - q25)) AS n_outliers
FROM boxes JOIN periods USING (game_code, period_kind, period_no)
GROUP BY game_code, period_kind, period_no, n, q25, q50, q75""",
)

GAME_UPPER_FENCES = build_query(
    _GAME_WEEKS_CTE,
    """
quartiles AS (
    SELECT game_code, quantile_cont(sold, 0.25) AS q25, quantile_cont(sold, 0.75) AS q75
    FROM weeks GROUP BY ALL
)""",
    """
SELECT game_code, q25, q75, q75 + 1.6 * (q75 - q25) AS fence,
       count(*) FILTER (10 * (sold - q75) > 16 * (q75 - q25)) AS n_above
FROM quartiles JOIN weeks USING (game_code) GROUP BY game_code, q25, q75""",
)

MONTHLY_PROFILE = build_query(
    _GAME_WEEKS_CTE,
    """
months AS (SELECT *, month(ds)::INT AS month_no, strftime(ds, '%b') AS month_name FROM weeks),
grid AS (
    SELECT *
    FROM (SELECT DISTINCT game_code FROM months), (SELECT DISTINCT month_no, month_name FROM months)
)""",
    """
SELECT game_code, month_no, month_name, coalesce(sum(sold), 0)::BIGINT AS sold
FROM grid LEFT JOIN months USING (game_code, month_no, month_name)
GROUP BY game_code, month_no, month_name""",
)
