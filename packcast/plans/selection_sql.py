"""DuckDB reference queries for the forecasts and losses of the saved models."""

from packcast.plans.inputs_sql import (
    ACTUALS_CTE,
    LOST_SALES_EXPR,
    OVER_SALES_EXPR,
    OVER_PLAN_SALES_EXPR,
    shipment_expr,
    build_query,
)

_FORECASTS_CTE = """
cells AS (
    UNPIVOT (SELECT sample_id, COLUMNS('^f_') FROM fold_features)
    ON COLUMNS('^f_') INTO NAME feature VALUE x
),
tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes, recursive := true)
    FROM model_trees
),
walks AS (
    SELECT sample_id, tree_id, 0 AS pos FROM fold_features JOIN model_trees USING (fold)
    UNION ALL
    SELECT sample_id, tree_id,
           if(if(x IS NULL OR isnan(x), missing_left, x <= threshold), left_pos, right_pos)
    FROM walks JOIN tree_nodes USING (tree_id, pos) LEFT JOIN cells USING (sample_id, feature)
    WHERE feature IS NOT NULL
),
sums AS (
    SELECT sample_id, sum(leaf_value) AS forecast
    FROM walks JOIN tree_nodes USING (tree_id, pos) WHERE feature IS NULL GROUP BY sample_id
),
forecasts AS (SELECT * FROM fold_features LEFT JOIN sums USING (sample_id))"""

PREDICT_SAVED_MODEL = build_query(
    _FORECASTS_CTE,
    "SELECT sample_id, fold, game_code, outlet_id, ds, forecast FROM forecasts",
)

SAVED_MODEL_LOSSES = build_query(
    _FORECASTS_CTE,
    ACTUALS_CTE,
    f"""
outcomes AS (
    SELECT fold, game_code, price, coalesce(sold, 0) AS own, coalesce(actual, 0) AS a,
           {shipment_expr("trunc(forecast)::BIGINT")} AS d, {shipment_expr("a")} AS t
    FROM forecasts JOIN game_policy USING (game_code)
    LEFT JOIN actuals USING (game_code, outlet_id, ds)
    WHERE split_name = 'test' AND forecast IS NOT NULL
)""",
    f"""
SELECT fold, game_code, sum(a)::BIGINT AS sales, sum(d)::BIGINT AS predict,
       {LOST_SALES_EXPR}, {OVER_SALES_EXPR}, {OVER_PLAN_SALES_EXPR}, lost_sales * price + 5 * over_sales AS losses,
       sum(greatest(own - d, 0) * price + 5 * greatest(d - own, 0))::BIGINT AS label_losses
FROM outcomes GROUP BY fold, game_code, price""",
)
