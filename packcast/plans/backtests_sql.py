"""DuckDB SQL reference queries for the backtests that need no model fitting."""

from packcast.plans.inputs_sql import (
    ACTUALS_CTE,
    FILLED_CTE,
    FOLDS_CTE,
    GRID_CTE,
    LATEST_FORECASTS_CTE,
    neighbor_fill_cte,
    build_query,
)
from packcast.plans.loading_sql import INGEST_SALES_EXPORT


def baseline_ctes(train_table: str, test_table: str) -> str:
    """Build CTEs ending in ``scored``, which holds the error metrics of both baselines.

    Forecasts use the ``ys`` lists in ``train_table`` and are compared to ``y`` in ``test_table``.
    """
    return f"""
baselines AS (
    SELECT unnest(['mean', 'last4']) AS model, cutoff, game_code, outlet_id,
           unnest([list_avg(ys), list_avg(ys[greatest(len(ys) - 3, 1):])]) AS forecast
    FROM {train_table} WHERE list_count(ys) = len(ys)
),
held_out AS (SELECT * FROM {test_table} JOIN folds ON ds > cutoff AND ds <= cutoff + 98),
scored AS (
    SELECT model, cutoff, game_code, outlet_id, forecast, count(y) AS n_test,
           avg(abs(y - forecast)) AS mae, sqrt(avg((y - forecast) ** 2)) AS rmse
    FROM baselines LEFT JOIN held_out USING (cutoff, game_code, outlet_id) GROUP BY ALL
)"""


def training_lists_cte(source: str) -> str:
    """Build the ``trains`` CTE, which collects each series' values up to each cutoff in ``ys``."""
    return f"""{FOLDS_CTE},
trains AS (
    SELECT cutoff, game_code, outlet_id, list(y::DOUBLE ORDER BY pos) AS ys
    FROM {source} JOIN folds ON ds <= cutoff GROUP BY ALL
)"""


BACKTEST_MEAN_BASELINES = build_query(
    FILLED_CTE,
    training_lists_cte("filled"),
    baseline_ctes("trains", "filled"),
    """
per_cutoff AS (SELECT model, avg(mae) AS mae, avg(rmse) AS rmse FROM scored GROUP BY model, cutoff),
per_model AS (
    SELECT model, avg(mae) AS model_mae, avg(rmse) AS model_rmse FROM per_cutoff GROUP BY model
)""",
    "SELECT * EXCLUDE (n_test) FROM scored JOIN per_model USING (model) WHERE n_test > 0",
)

LEAK_FREE_BACKTEST = build_query(
    GRID_CTE,
    training_lists_cte("grid"),
    neighbor_fill_cte(
        "passes", "cutoff, game_code, outlet_id", "trains WHERE list_count(ys) >= 30"
    ),
    baseline_ctes("passes", "grid"),
    "SELECT * FROM scored",
)

FORECAST_ERRORS = build_query(
    LATEST_FORECASTS_CTE,
    ACTUALS_CTE,
    """
pairs AS (
    SELECT model, game_code, outlet_id, forecast AS f, coalesce(actual, 0) AS a
    FROM latest LEFT JOIN actuals USING (game_code, outlet_id, ds) WHERE isfinite(forecast)
)""",
    """
SELECT model, game_code, outlet_id, count(*) AS n, avg(abs(f - a)) AS mae,
       avg((f - a) ** 2) AS mse, sqrt(mse) AS rmse,
       avg(if(f = a, 0, 200 * abs(f - a) / (abs(a) + abs(f)))) AS smape
FROM pairs GROUP BY model, game_code, outlet_id""",
)

# Fitting is impractical in SQL, so this query reads fitted models from a ``series_models`` table.
ADVANCED_SMOOTHING_STATES = build_query(
    f"""
fresh AS (
    SELECT game_code, outlet_id, ds, sum(sold) AS y FROM ({INGEST_SALES_EXPORT})
    WHERE status = 'ok' AND ds > (SELECT max(last_ds) FROM series_models) GROUP BY ALL
),
dates AS (SELECT ds, row_number() OVER (ORDER BY ds) AS step FROM fresh GROUP BY ds),
states AS (
    SELECT * EXCLUDE (last_ds, naive_sse, sse, forecasts), 0::BIGINT AS n_observed,
           last_ds AS new_ds, final_level AS new_level, final_trend AS new_trend, 0 AS n_steps
    FROM series_models
    UNION ALL
    SELECT * EXCLUDE (ds, y, f, level) REPLACE (
        n_observed + (y IS NOT NULL)::INT AS n_observed, ds AS new_ds, level AS new_level,
        beta * (level - new_level) + (1 - beta) * phi * new_trend AS new_trend,
        n_steps + 1 AS n_steps
    )
    FROM (
        SELECT states.*, ds, y, new_level + phi * new_trend AS f,
               alpha * coalesce(y, f) + (1 - alpha) * f AS level
        FROM states JOIN dates ON step = n_steps + 1
        LEFT JOIN fresh USING (game_code, outlet_id, ds)
    )
)""",
    """
SELECT * EXCLUDE (n_steps),
       [new_level + new_trend * list_sum([phi ** k FOR k IN range(1, h + 1)])
        FOR h IN range(1, 15)] AS forecasts
FROM states WHERE n_steps = (SELECT count(*) FROM dates)""",
)
