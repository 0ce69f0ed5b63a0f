"""DuckDB SQL reference queries for the diagnostic jobs that need no regression model."""

from packcast.plans.inputs_sql import (
    FILLED_CTE,
    FOLDS_CTE,
    SERIES_WINDOW_SPEC,
    build_query,
)

_SERIES_PARTITION = "PARTITION BY game_code, outlet_id"

_TREND_CTE = f"""
centred AS (
    SELECT *, count(*) OVER ({_SERIES_PARTITION}) AS n,
           (sum(y) OVER (w ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
            + (lag(y, 26) OVER w + lead(y, 26) OVER w) / 2) / 52 AS level
    FROM filled WINDOW w AS ({SERIES_WINDOW_SPEC})
),
edges AS (
    SELECT game_code, outlet_id,
           regr_slope(level, pos) FILTER (pos <= 78) AS front_slope,
           regr_intercept(level, pos) FILTER (pos <= 78) AS front_start,
           regr_slope(level, pos) FILTER (pos > n - 78) AS back_slope,
           regr_intercept(level, pos) FILTER (pos > n - 78) AS back_start
    FROM centred WHERE n >= 104 GROUP BY ALL
),
trended AS (
    SELECT game_code, outlet_id, ds, y, pos % 52 AS phase, coalesce(
        level, if(pos <= 26, front_start + front_slope * pos, back_start + back_slope * pos)
    ) AS trend
    FROM centred JOIN edges USING (game_code, outlet_id)
)"""

ROLLING_MEAN = build_query(
    FILLED_CTE,
    f"""
SELECT game_code, outlet_id, ds, y,
       CASE WHEN pos > 3 THEN avg(y) OVER ({SERIES_WINDOW_SPEC} ROWS 3 PRECEDING) END AS smoothed
FROM filled""",
)

DIFFERENCE_SERIES = build_query(
    FILLED_CTE,
    f"""
deltas AS (
    SELECT 'filled_diff1' AS preparation, game_code, outlet_id, ds,
           y - lag(y) OVER ({SERIES_WINDOW_SPEC}) AS delta
    FROM filled
    UNION ALL
    SELECT 'filled_diff2', game_code, outlet_id, ds, y - lag(y, 2) OVER ({SERIES_WINDOW_SPEC}) FROM filled
    UNION ALL
    SELECT 'zero_diff1', game_code, outlet_id, ds,
           coalesce(y, 0) - lag(coalesce(y, 0)) OVER ({SERIES_WINDOW_SPEC})
    FROM grid
)""",
    """
SELECT * FROM deltas QUALIFY bool_and(delta IS NOT NULL) OVER (PARTITION BY preparation, ds)""",
)

LAG_PAIRS = build_query(
    FILLED_CTE,
    f"""
SELECT game_code, outlet_id, ds, y, lead(ds) OVER w AS next_ds, lead(y) OVER w AS y_next
FROM filled WINDOW w AS ({SERIES_WINDOW_SPEC}) QUALIFY next_ds IS NOT NULL""",
)

AUTOCORRELATION = build_query(
    FILLED_CTE,
    f"""
offsets AS (SELECT *, y - avg(y) OVER ({_SERIES_PARTITION}) AS e FROM filled),
spreads AS (
    SELECT game_code, outlet_id, CASE WHEN min(y) < max(y) THEN sum(e * e) END AS spread
    FROM offsets GROUP BY ALL
)""",
    """
SELECT game_code, outlet_id, (b.pos - a.pos)::INT AS lag_no, sum(a.e * b.e / spread) AS acf
FROM offsets a JOIN offsets b USING (game_code, outlet_id) JOIN spreads USING (game_code, outlet_id)
WHERE b.pos > a.pos GROUP BY ALL""",
)

DECOMPOSE_ADDITIVE = build_query(
    FILLED_CTE,
    _TREND_CTE,
    f"""
phases AS (
    SELECT game_code, outlet_id, phase,
           avg(y - trend) - avg(avg(y - trend)) OVER ({_SERIES_PARTITION}) AS seasonal
    FROM trended GROUP BY game_code, outlet_id, phase
)""",
    """
SELECT game_code, outlet_id, ds, y, trend, seasonal, y - trend - seasonal AS residual,
       CASE WHEN abs(seasonal) > 1e-6 THEN (y - trend) / seasonal END AS scaled
FROM trended JOIN phases USING (game_code, outlet_id, phase)""",
)

DECOMPOSE_MULTIPLICATIVE = build_query(
    FILLED_CTE,
    _TREND_CTE,
    f"""
positive AS (SELECT * FROM trended QUALIFY min(least(y, trend)) OVER ({_SERIES_PARTITION}) >= 1e-9),
phases AS (
    SELECT game_code, outlet_id, phase,
           avg(y / trend) / avg(avg(y / trend)) OVER ({_SERIES_PARTITION}) AS seasonal
    FROM positive GROUP BY game_code, outlet_id, phase
)""",
    """
SELECT game_code, outlet_id, ds, y, trend, seasonal, y / (trend * seasonal) AS residual
FROM positive JOIN phases USING (game_code, outlet_id, phase)""",
)

KPSS_DIFF_ORDERS = build_query(
    FILLED_CTE,
    FOLDS_CTE,
    f"""
orders AS (
    SELECT game_code, outlet_id, ds, pos, 0 AS d, y AS x FROM filled
    UNION ALL
    SELECT game_code, outlet_id, ds, pos, 1, y - lag(y) OVER ({SERIES_WINDOW_SPEC}) FROM filled
),
offsets AS (
    SELECT *, x - avg(x) OVER w AS e, floor(4 * (count(*) OVER w / 100) ** 0.25) AS lags
    FROM orders JOIN folds ON ds <= cutoff WHERE x IS NOT NULL
    WINDOW w AS ({_SERIES_PARTITION}, cutoff, d)
),
sums AS (
    SELECT *, sum(e) OVER w AS running,
           sum(e) OVER (w ROWS BETWEEN lags::INT PRECEDING AND 1 PRECEDING) AS near,
           sum(e * pos) OVER (w ROWS BETWEEN lags::INT PRECEDING AND 1 PRECEDING) AS near_moment
    FROM offsets WINDOW w AS ({_SERIES_PARTITION}, cutoff, d ORDER BY pos)
),
verdicts AS (
    SELECT cutoff, game_code, outlet_id, d,
           sum(e * e + 2 * e * coalesce(near - (near * pos - near_moment) / (lags + 1), 0)) AS s,
           max(x) - min(x) < 1e-6 OR sum(running ** 2) / (count(*) * s) <= 0.463 AS is_level
    FROM sums GROUP BY cutoff, game_code, outlet_id, d
)""",
    """
SELECT cutoff, game_code, outlet_id, coalesce(min(d) FILTER (is_level), 2) AS diffs
FROM verdicts GROUP BY cutoff, game_code, outlet_id""",
)
