"""DuckDB reference queries for the panel jobs."""

from packcast.plans.inputs_sql import (
    FILLED_CTE,
    FOLDS_CTE,
    GRID_CTE,
    SERIES_WINDOW_SPEC,
    WEEKLY_CTE,
    build_query,
)

SERIES_COVERAGE = build_query(
    WEEKLY_CTE,
    """
SELECT game_code, outlet_id, count(*) AS n_observed,
       (SELECT count(DISTINCT ds) FROM weekly) - count(*) AS n_missing,
       min(ds) AS first_ds, max(ds) AS last_ds, count(*) >= 30 AS long_enough,
       row_number() OVER (ORDER BY count(*), game_code, outlet_id) AS place
FROM weekly GROUP BY game_code, outlet_id""",
)

SERIES_LENGTH_HISTOGRAM = build_query(
    WEEKLY_CTE,
    """
lengths AS (SELECT count(*) AS length FROM weekly GROUP BY game_code, outlet_id),
span AS (
    SELECT if(min(length) = max(length), 0.5, 0) AS margin,
           min(length) - margin AS low, (max(length) + margin - low) * 0.1 AS width
    FROM lengths HAVING count(*) > 0
),
bins AS (
    SELECT bin_no, low + bin_no * width AS lower_edge, lower_edge + width AS upper_edge
    FROM span, range(10) AS numbers(bin_no)
)""",
    """
SELECT bin_no::INT AS bin_no, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
       count(length) AS n_series
FROM bins LEFT JOIN lengths ON length >= lower_edge AND (length < upper_edge OR bin_no = 9)
GROUP BY ALL""",
)

DENSE_WEEKLY_PANEL = build_query(
    WEEKLY_CTE,
    """
sundays AS (
    SELECT game_code, outlet_id, ds + (7 - isodow(ds))::INT AS ds, sum(y)::BIGINT AS y
    FROM weekly GROUP BY 1, 2, 3
),
calendar AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY))::DATE AS ds FROM sundays
),
grid AS (SELECT * FROM (SELECT DISTINCT game_code, outlet_id FROM sundays), calendar)""",
    """
SELECT *, coalesce(y, 0) AS y_zero FROM grid LEFT JOIN sundays USING (game_code, outlet_id, ds)""",
)

FILL_FORWARD = build_query(
    GRID_CTE,
    f"""
SELECT game_code, outlet_id, ds, y,
       coalesce(last_value(y IGNORE NULLS) OVER ({SERIES_WINDOW_SPEC}), 0) AS y_forward
FROM grid""",
)

FILL_LINEAR = build_query(
    GRID_CTE,
    f"""
points AS (SELECT *, CASE WHEN y IS NOT NULL THEN [pos, y] END AS point FROM grid),
spans AS (
    SELECT *, last_value(point IGNORE NULLS) OVER ({SERIES_WINDOW_SPEC}) AS a,
           last_value(point IGNORE NULLS) OVER ({SERIES_WINDOW_SPEC} DESC) AS b
    FROM points
)""",
    """
SELECT game_code, outlet_id, ds, y,
       coalesce(y, (a[2] * (b[1] - pos) + b[2] * (pos - a[1])) / (b[1] - a[1])) AS y_linear
FROM spans""",
)

PREPARE_FILLED_PANELS = build_query(
    FILLED_CTE,
    f"""
SELECT game_code, outlet_id, ds, grid.y,
       last_value(grid.y IGNORE NULLS) OVER ({SERIES_WINDOW_SPEC} DESC) AS y_backward,
       filled.y AS y_neighbor
FROM grid JOIN filled USING (game_code, outlet_id, ds, pos)""",
)

STORE_SERIES_PANEL = build_query(
    FILLED_CTE,
    """
series AS (SELECT game_code, outlet_id, count(*)::INT AS n_observed FROM weekly GROUP BY ALL)""",
    """
SELECT game_code, outlet_id, ds, n_observed, weekly.y, filled.y AS y_neighbor
FROM (SELECT * FROM series, calendar)
LEFT JOIN weekly USING (game_code, outlet_id, ds)
LEFT JOIN filled USING (game_code, outlet_id, ds)""",
)

COMPARE_FILL_METHODS = build_query(
    GRID_CTE,
    f"""
neighbors AS (
    SELECT *, lag(y) OVER w AS a, lag(pos) OVER w AS a_pos, lead(y) OVER w AS b,
           lead(pos) OVER w AS b_pos,
           avg(y) OVER (w RANGE BETWEEN 4 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW) AS around
    FROM grid WHERE y IS NOT NULL WINDOW w AS ({SERIES_WINDOW_SPEC})
),
estimates AS (
    SELECT game_code, y, unnest(['zero', 'forward', 'backward', 'linear', 'neighbor']) AS method,
           unnest([
               0, coalesce(a, 0), b,
               (a * (b_pos - pos) + b * (pos - a_pos)) / (b_pos - a_pos), around
           ]) AS estimate
    FROM neighbors
)""",
    """
SELECT game_code, method, count(estimate) AS n, avg(abs(estimate - y)) AS mae,
       sqrt(avg((estimate - y) ** 2)) AS rmse
FROM estimates GROUP BY ALL""",
)

SAMPLE_SERIES = build_query(
    GRID_CTE,
    """
picks AS (
    SELECT *, row_number() OVER (
        ORDER BY md5('1_' || game_code || '_' || outlet_id), game_code, outlet_id
    )::INT AS pick_no
    FROM kept
)""",
    """
SELECT game_code, outlet_id, ds, pick_no, y
FROM grid JOIN picks USING (game_code, outlet_id) WHERE pick_no <= 10""",
)

ROLLING_ORIGIN_FOLDS = build_query(
    WEEKLY_CTE,
    FOLDS_CTE,
    """
SELECT fold, game_code, outlet_id, ds, cutoff, if(ds <= cutoff, 'train', 'test') AS split_name,
       CASE WHEN ds > cutoff THEN ((ds - cutoff + 6) // 7)::INT END AS step, y
FROM weekly JOIN folds ON ds <= cutoff + 98""",
)
