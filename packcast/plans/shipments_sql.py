"""DuckDB SQL queries for the results of the shipment jobs."""

from packcast.plans.backtests_sql import baseline_ctes, training_lists_cte
from packcast.plans.inputs_sql import (
    ACTUALS_CTE,
    FOLDS_CTE,
    LATEST_FORECASTS_CTE,
    LOST_SALES_EXPR,
    OUTCOMES_CTE,
    OVER_SALES_EXPR,
    OVER_PLAN_SALES_EXPR,
    SHIPPED_CTE,
    WEEKLY_CTE,
    ZERO_FILLED_CTE,
    shipment_expr,
    build_query,
)

_ROSTERED_CTE = f"""{SHIPPED_CTE},
listed AS (
    SELECT model, game_code, outlet_id, ds, count(*) FILTER (NOT isnan(base_forecast)) > 0 AS active
    FROM outlet_roster
    JOIN (SELECT DISTINCT model, game_code FROM shipped) USING (game_code)
    JOIN (SELECT DISTINCT model, ds FROM shipped) USING (model, ds)
    GROUP BY model, game_code, outlet_id, ds
),
rostered AS (
    SELECT model, game_code, outlet_id, ds, price,
           CASE WHEN p IS NOT NULL THEN if(active, 'planned', 'off_roster')
                ELSE if(active, 'no_forecast', 'blank') END AS status,
           if(active, coalesce(p, pack_size), 0) AS predicted,
           if(p IS NULL, pack_size, if(active, d, 0)) AS shipment
    FROM (SELECT model, game_code, outlet_id, ds, p, d FROM shipped)
    FULL JOIN listed USING (model, game_code, outlet_id, ds) JOIN game_policy USING (game_code)
)"""


def _smape_expr(x: str, y: str) -> str:
    return f"avg(if({x} = {y}, 0, 200 * abs({x} - {y}) / (abs({x}) + abs({y}))))"


RECENT_MEAN_STOCKING_LOSS = build_query(
    WEEKLY_CTE,
    FOLDS_CTE,
    f"""
series AS (
    SELECT cutoff, game_code, outlet_id,
           trunc(coalesce(sum(y) FILTER (ds > cutoff - 28 AND ds <= cutoff), 0) / 4)::BIGINT AS p,
           coalesce(sum(y) FILTER (ds > cutoff), 0) AS a
    FROM weekly JOIN folds ON ds <= cutoff + 7
    GROUP BY cutoff, game_code, outlet_id HAVING min(ds) <= cutoff
),
outcomes AS (
    SELECT *, {shipment_expr("p")} AS d, {shipment_expr("a")} AS t FROM series JOIN game_policy USING (game_code)
)""",
    f"""
SELECT cutoff, game_code, count(*) AS ops_count, sum(a)::BIGINT AS sales,
       sum(p)::BIGINT AS origin_predict, sum(d)::BIGINT AS predict, {LOST_SALES_EXPR}, {OVER_SALES_EXPR}, {OVER_PLAN_SALES_EXPR},
       lost_sales * price + 5 * over_sales AS losses
FROM outcomes GROUP BY cutoff, game_code, price""",
)

PLAN_SHIPMENTS = build_query(
    LATEST_FORECASTS_CTE,
    f"""
sized AS (
    SELECT *, try_cast(trunc(forecast) AS BIGINT) AS p,
           try_cast({shipment_expr("p::HUGEINT")} AS BIGINT) AS d
    FROM latest LEFT JOIN game_policy USING (game_code)
),
checked AS (
    SELECT *, CASE WHEN pack_size IS NULL THEN 'no_policy'
                   WHEN isfinite(forecast) IS NOT TRUE THEN 'no_forecast'
                   WHEN p IS NULL OR d IS NULL THEN 'out_of_range' ELSE 'ok' END AS status
    FROM sized
)""",
    """
SELECT model, game_code, outlet_id, ds, forecast_id, status,
       if(status = 'ok', p, NULL) AS predicted,
       if(status = 'ok', 100 / (100 - writeoff_pct), NULL) AS uplift,
       if(status = 'ok', d, NULL) AS shipment, shipment // pack_size AS packs
FROM checked""",
)

BEST_BASELINE_SHIPMENTS = build_query(
    ZERO_FILLED_CTE,
    training_lists_cte("zero_filled"),
    baseline_ctes("trains", "zero_filled"),
    """
scores AS (
    SELECT game_code, outlet_id, avg(rmse) FILTER (model = 'mean') AS of_mean,
           avg(rmse) FILTER (model = 'last4') AS of_last4, of_mean - of_last4 > 1e-9 AS recent_wins
    FROM scored GROUP BY game_code, outlet_id
),
levels AS (
    SELECT game_code, outlet_id, sum(y) / count(*) AS overall,
           list_avg(list(y ORDER BY pos DESC)[1:4]) AS recent
    FROM zero_filled GROUP BY ALL
)""",
    f"""
SELECT game_code, outlet_id, if(recent_wins, 'last4', 'mean') AS model,
       if(recent_wins, of_last4, of_mean) AS score,
       trunc(if(recent_wins, recent, overall))::BIGINT AS predicted, {shipment_expr("predicted")} AS shipment
FROM levels LEFT JOIN scores USING (game_code, outlet_id) JOIN game_policy USING (game_code)""",
)

IDEAL_SHIPMENTS = build_query(
    ACTUALS_CTE,
    f"""
SELECT game_code, outlet_id, ds, actual, {shipment_expr("actual")} AS ideal,
       ideal - actual AS planned_surplus
FROM actuals LEFT JOIN game_policy USING (game_code)""",
)

ACTUALS_IN_SCOPE = build_query(
    ACTUALS_CTE,
    """
issued AS (
    SELECT DISTINCT model, game_code, outlet_id, ds, true AS found FROM planner_forecasts
)""",
    """
SELECT model, game_code, outlet_id, ds, actual, found IS NOT NULL AS has_forecast
FROM actuals
JOIN (SELECT DISTINCT model, game_code FROM issued) USING (game_code)
JOIN (SELECT DISTINCT model, ds FROM issued) USING (model, ds)
LEFT JOIN issued USING (model, game_code, outlet_id, ds)""",
)

FORECAST_SCORECARD = build_query(
    OUTCOMES_CTE,
    f"""
SELECT model, ds, game_code, sum(a)::BIGINT AS sales, sum(p)::BIGINT AS origin_predict,
       sum(d)::BIGINT AS predict, count(*) AS ops_count,
       sum(greatest(p - a, 0))::BIGINT AS origin_over_sales,
       sum(greatest(a - p, 0))::BIGINT AS origin_lost_sales, {OVER_SALES_EXPR}, {OVER_PLAN_SALES_EXPR}, {LOST_SALES_EXPR},
       count(*) FILTER (a > d) AS lost_sales_count,
       100 * lost_sales / nullif(sales, 0) AS lost_percent,
       100 - 100 * sales / nullif(predict, 0) AS util_coef,
       100 * over_plan_sales / nullif(sales, 0) AS util_over_plan_percent,
       avg((d - a) ** 2) AS mse, avg((p - a) ** 2) AS origin_mse, {_smape_expr("a", "d")} AS smape,
       {_smape_expr("a", "p")} AS origin_smape, {_smape_expr("t", "d")} AS plan_smape
FROM outcomes GROUP BY model, ds, game_code""",
)

BUSINESS_LOSSES = build_query(
    OUTCOMES_CTE,
    f"""
SELECT model, ds, game_code, price, {LOST_SALES_EXPR}, {OVER_SALES_EXPR}, {OVER_PLAN_SALES_EXPR},
       lost_sales * price AS lost_sales_losses, lost_sales_losses + 5 * over_sales AS losses,
       lost_sales_losses + 5 * over_plan_sales AS over_plan_losses
FROM outcomes GROUP BY model, ds, game_code, price""",
)

LOSS_TOTALS = build_query(
    OUTCOMES_CTE,
    f"""
totals AS (
    SELECT model, count(*) AS n_rows, {LOST_SALES_EXPR}, {OVER_SALES_EXPR}, {OVER_PLAN_SALES_EXPR},
           coalesce(sum(price * greatest(a - d, 0)), 0)::BIGINT AS lost_sales_losses,
           coalesce(sum(price * greatest(a - d, 0) + 5 * greatest(d - a, 0)), 0)::BIGINT AS losses,
           count(DISTINCT game_code) FILTER (price IS NULL) AS unpriced_games
    FROM outcomes GROUP BY model
)""",
    "SELECT *, row_number() OVER (ORDER BY losses, model) = 1 AS is_best FROM totals",
)

COSTLIEST_OUTLETS = build_query(
    OUTCOMES_CTE,
    f"""
totals AS (
    SELECT model, outlet_id, {LOST_SALES_EXPR}, {OVER_SALES_EXPR},
           sum(price * greatest(a - d, 0) + 5 * greatest(d - a, 0))::BIGINT AS losses
    FROM outcomes WHERE price IS NOT NULL GROUP BY model, outlet_id
)""",
    """
SELECT model, row_number() OVER (PARTITION BY model ORDER BY losses DESC, outlet_id)::INT AS place,
       outlet_id, lost_sales, over_sales, losses
FROM totals QUALIFY place <= 10""",
)

ROSTER_SHIPMENTS = build_query(_ROSTERED_CTE, "SELECT * EXCLUDE (price) FROM rostered")

ROSTER_LOSSES = build_query(
    _ROSTERED_CTE,
    ACTUALS_CTE,
    """
outcomes AS (
    SELECT *, shipment AS d, if(status IN ('planned', 'off_roster'), coalesce(actual, 0), 0) AS a
    FROM rostered LEFT JOIN actuals USING (game_code, outlet_id, ds)
)""",
    f"""
SELECT model, ds, game_code, count(*) AS ops_count, sum(a)::BIGINT AS sales,
       sum(d)::BIGINT AS predict, {LOST_SALES_EXPR}, {OVER_SALES_EXPR}, lost_sales * price + 5 * over_sales AS losses
FROM outcomes GROUP BY model, ds, game_code, price""",
)
